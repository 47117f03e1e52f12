WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), months AS (
    SELECT CAST(DATE_TRUNC('month', order_date) AS DATE) AS month,
           GREATEST(CAST(DATE_TRUNC('month', order_date) AS DATE),
                    COALESCE(CAST(DATE_TRUNC('month', created_timestamp) AS DATE), DATE '1970-01-01')) AS load_month, total_value
    FROM o
), added AS (
    SELECT month, load_month, COUNT(*) AS added_orders, SUM(total_value) AS added_revenue FROM months GROUP BY ALL
)
SELECT *, SUM(added_orders) OVER w AS reported_orders, SUM(added_revenue) OVER w AS reported_revenue,
       ROUND(100.0 * CAST(SUM(added_revenue) OVER w AS DOUBLE) / CAST(SUM(added_revenue) OVER (PARTITION BY month) AS DOUBLE), 2) AS reported_pct
FROM added WINDOW w AS (PARTITION BY month ORDER BY load_month)
