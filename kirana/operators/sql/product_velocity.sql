WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
SELECT o.product_id, p.category, p.brand, p.psku, p.sku, COUNT(*) AS order_frequency,
       CAST(SUM(o.quantity) AS BIGINT) AS total_units, SUM(o.total_value) AS total_revenue,
       CAST(SUM(o.quantity) AS DOUBLE) / COUNT(*) AS avg_units_per_order,
       CASE WHEN COUNT(*) > 1 THEN CAST(MAX(o.order_date) - MIN(o.order_date) AS DOUBLE) / (COUNT(*) - 1) END
         AS avg_days_between_orders,
       MIN(o.order_date) AS first_order, MAX(o.order_date) AS last_order
FROM o JOIN p USING (product_id)
GROUP BY 1, 2, 3, 4, 5
HAVING COUNT(*) >= 10
ORDER BY order_frequency DESC, product_id LIMIT 500
