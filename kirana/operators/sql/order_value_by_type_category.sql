WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
SELECT s.store_type, p.category, COUNT(*) AS order_count,
       CAST(SUM(o.total_value) AS DOUBLE) / COUNT(*) AS avg_order_value,
       SUM(o.total_value) AS total_revenue, CAST(SUM(o.quantity) AS BIGINT) AS total_units,
       STDDEV_SAMP(CAST(o.total_value AS DOUBLE)) AS stddev_order_value
FROM o JOIN stores s USING (store_id) JOIN p USING (product_id)
GROUP BY 1, 2 ORDER BY 1, 4 DESC
