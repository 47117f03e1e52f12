WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
, b AS (
    SELECT CASE WHEN total_value < 50 THEN '₹0-50' WHEN total_value < 100 THEN '₹50-100'
                WHEN total_value < 200 THEN '₹100-200' WHEN total_value < 500 THEN '₹200-500'
                WHEN total_value < 1000 THEN '₹500-1000' WHEN total_value < 2000 THEN '₹1000-2000'
                ELSE '₹2000+' END AS price_segment,
           CASE WHEN total_value < 50 THEN 0 WHEN total_value < 100 THEN 50 WHEN total_value < 200 THEN 100
                WHEN total_value < 500 THEN 200 WHEN total_value < 1000 THEN 500 WHEN total_value < 2000 THEN 1000
                ELSE 2000 END AS low, total_value, quantity
    FROM o
), g AS (
    SELECT price_segment, low, COUNT(*) AS order_count, SUM(total_value) AS total_revenue,
           CAST(SUM(total_value) AS DOUBLE) / COUNT(*) AS avg_order_value,
           CAST(SUM(quantity) AS DOUBLE) / COUNT(*) AS avg_quantity
    FROM b GROUP BY 1, 2
), c AS (
    SELECT *, CAST(SUM(order_count) OVER () AS HUGEINT) AS n_all,
           CAST(total_revenue * 100 AS HUGEINT) AS a, CAST(SUM(total_revenue) OVER () * 100 AS HUGEINT) AS r_all
    FROM g
)
SELECT price_segment, order_count, total_revenue, avg_order_value, avg_quantity,
       CAST((20000 * order_count + n_all) // (2 * n_all) AS DOUBLE) / 100 AS order_pct,
       CAST((20000 * a + r_all) // (2 * r_all) AS DOUBLE) / 100 AS revenue_pct
FROM c ORDER BY low
