WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
, g AS (SELECT order_date AS period, COUNT(*) AS orders, SUM(total_value) AS revenue FROM o GROUP BY 1),
l AS (SELECT *, LAG(orders) OVER (ORDER BY period) AS prev_orders, LAG(revenue) OVER (ORDER BY period) AS prev_revenue FROM g),
c AS (SELECT *, CAST((revenue - prev_revenue) * 100 AS HUGEINT) AS a, CAST(prev_revenue * 100 AS HUGEINT) AS b,
             CAST(orders - prev_orders AS HUGEINT) AS oa, CAST(prev_orders AS HUGEINT) AS ob FROM l)
SELECT period, orders, revenue, prev_orders, prev_revenue,
       CASE WHEN ob <> 0 THEN SIGN(oa) * CAST((20000 * ABS(oa) + ob) // (2 * ob) AS DOUBLE) / 100 END AS orders_change_pct,
       CASE WHEN b <> 0 THEN SIGN(a) * CAST((20000 * ABS(a) + b) // (2 * b) AS DOUBLE) / 100 END AS revenue_change_pct
FROM c ORDER BY period
