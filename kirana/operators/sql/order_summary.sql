WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
)
SELECT s.store_type, COUNT(*) AS orders, MIN(o.order_date) AS first_date, MAX(o.order_date) AS last_date,
       CAST(SUM(o.total_value) AS DOUBLE) / COUNT(*) AS avg_order_value
FROM o JOIN stores s USING (store_id) GROUP BY 1 ORDER BY avg_order_value DESC
