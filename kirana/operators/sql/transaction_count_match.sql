WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
)
, n AS (SELECT COUNT(*) AS orders FROM o), t AS (SELECT COUNT(*) AS transactions FROM order_transactions)
SELECT orders, transactions, 2 * orders AS expected, transactions = 2 * orders AS passed FROM n, t
