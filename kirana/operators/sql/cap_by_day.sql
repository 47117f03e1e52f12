WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
)
, d AS (SELECT order_date, COUNT(*) AS n FROM o GROUP BY 1),
c AS (SELECT order_date, COALESCE(SUM(n) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM d),
lim AS (SELECT COUNT(*) // 2 AS l FROM o)
SELECT o.order_id, o.store_id, o.product_id, o.order_date, o.quantity, o.total_value, o.created_timestamp
FROM o JOIN c ON o.order_date = c.order_date, lim WHERE c.before < lim.l
