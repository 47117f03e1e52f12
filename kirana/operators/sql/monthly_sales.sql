WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
SELECT CAST(DATE_TRUNC('month', order_date) AS DATE) AS month, COUNT(*) AS order_count,
       SUM(total_value) AS total_revenue
FROM o GROUP BY 1 ORDER BY 1
