WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
, per_order AS (
    SELECT o.order_id, o.order_date, COUNT(t.transaction_id) AS n
    FROM o LEFT JOIN order_transactions t ON t.order_id = o.order_id GROUP BY 1, 2
), m AS (
    SELECT CAST(DATE_TRUNC('month', order_date) AS DATE) AS month, COUNT(*) AS orders, CAST(SUM(n) AS BIGINT) AS transactions,
           COUNT(*) FILTER (WHERE n < 2) AS orders_short, COUNT(*) FILTER (WHERE n > 2) AS orders_over
    FROM per_order GROUP BY 1
), orph AS (
    SELECT CAST(DATE_TRUNC('month', date) AS DATE) AS month, COUNT(*) AS orphan_transactions
    FROM order_transactions t WHERE t.order_id IS NULL OR t.order_id NOT IN (SELECT order_id FROM o) GROUP BY 1
)
SELECT COALESCE(m.month, orph.month) AS month, COALESCE(orders, 0) AS orders, COALESCE(transactions, 0) AS transactions,
       CASE WHEN COALESCE(orders, 0) > 0 THEN CAST(COALESCE(transactions, 0) AS DOUBLE) / orders END AS ratio,
       COALESCE(orders_short, 0) AS orders_short, COALESCE(orders_over, 0) AS orders_over,
       COALESCE(orphan_transactions, 0) AS orphan_transactions
FROM m FULL OUTER JOIN orph ON m.month = orph.month ORDER BY 1
