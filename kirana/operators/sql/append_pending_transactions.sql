WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
)
, t AS (SELECT COALESCE(MAX(order_id), 0) AS m, COUNT(*) AS c FROM order_transactions),
n AS (SELECT COUNT(*) AS v FROM o),
todo AS (SELECT o.*, ROW_NUMBER() OVER (ORDER BY order_id) - 1 AS k FROM o, t, n WHERE o.order_id > t.m AND t.c < 2 * n.v)
SELECT CAST(t.c + k * 2 + c.copy AS BIGINT) AS transaction_id, order_id, store_id, product_id, order_date AS date, quantity,
       total_value AS value,
       CAST(CAST((CAST(total_value * 100 AS BIGINT) * 2 + quantity) // (2 * quantity) AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2)) AS unit_price
FROM todo, t, (SELECT 1 AS copy UNION ALL SELECT 2) c
