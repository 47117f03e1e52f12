WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
)
, r AS (SELECT DISTINCT * FROM order_transactions),
ids AS (SELECT transaction_id, COUNT(*) AS n FROM r WHERE transaction_id IS NOT NULL GROUP BY 1)
SELECT r.* FROM r JOIN ids ON r.transaction_id = ids.transaction_id
WHERE ids.n = 1 AND r.order_id IN (SELECT order_id FROM o)
  AND r.date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31' AND r.quantity >= 1 AND r.value > 0
