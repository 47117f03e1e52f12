WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
SELECT s.store_type, s.cycle_days, s.avg_sales_multiplier,
       COUNT(DISTINCT o.store_id) AS store_count, COUNT(*) AS total_orders,
       CAST(SUM(o.total_value) AS DOUBLE) / COUNT(*) AS avg_order_value,
       STDDEV_SAMP(CAST(o.total_value AS DOUBLE)) AS stddev_order_value,
       SUM(o.total_value) AS total_revenue, CAST(SUM(o.quantity) AS BIGINT) AS total_units,
       MIN(o.total_value) AS min_order, MAX(o.total_value) AS max_order,
       QUANTILE_CONT(CAST(o.total_value AS DOUBLE), 0.25) AS p25_order_value,
       QUANTILE_CONT(CAST(o.total_value AS DOUBLE), 0.5) AS median_order_value,
       QUANTILE_CONT(CAST(o.total_value AS DOUBLE), 0.75) AS p75_order_value
FROM o JOIN stores s USING (store_id)
WHERE s.store_type IN ('Mobile', 'Supermarket', 'Hypermarket')
GROUP BY 1, 2, 3 ORDER BY total_revenue DESC
