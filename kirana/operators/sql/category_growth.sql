WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
, g AS (
    SELECT CAST(DATE_TRUNC('month', o.order_date) AS DATE) AS month, p.category, COUNT(*) AS orders,
           SUM(o.total_value) AS revenue, CAST(SUM(o.quantity) AS BIGINT) AS units
    FROM o JOIN p USING (product_id) GROUP BY 1, 2
), l AS (SELECT *, LAG(revenue) OVER (PARTITION BY category ORDER BY month) AS prev FROM g),
c AS (SELECT *, CAST((revenue - prev) * 100 AS HUGEINT) AS a, CAST(prev * 100 AS HUGEINT) AS b FROM l)
SELECT month, category, orders, revenue, CAST(revenue AS DOUBLE) / orders AS avg_order_value, units,
       prev AS prev_month_revenue,
       CASE WHEN b <> 0 THEN SIGN(a) * SIGN(b) * CAST((20000 * ABS(a) + ABS(b)) // (2 * ABS(b)) AS DOUBLE) / 100 END
         AS mom_growth_pct
FROM c ORDER BY month, revenue DESC
