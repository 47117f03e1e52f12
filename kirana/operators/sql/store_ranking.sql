WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
, g AS (
    SELECT o.store_id, s.store_type, s.city, s.region, s.state, s.avg_sales_multiplier,
           COUNT(*) AS total_orders, SUM(o.total_value) AS total_revenue,
           CAST(SUM(o.quantity) AS BIGINT) AS total_units, COUNT(DISTINCT o.product_id) AS unique_products_ordered
    FROM o JOIN stores s USING (store_id) GROUP BY 1, 2, 3, 4, 5, 6
), r AS (
    SELECT *, RANK() OVER (PARTITION BY store_type ORDER BY total_revenue DESC) AS rd,
              RANK() OVER (PARTITION BY store_type ORDER BY total_revenue ASC) AS ra,
              COUNT(*) OVER (PARTITION BY store_type) AS m
    FROM g
)
SELECT store_id, store_type, city, region, state, avg_sales_multiplier, total_orders, total_revenue,
       CAST(total_revenue AS DOUBLE) / total_orders AS avg_order_value, total_units, unique_products_ordered,
       CAST(rd AS INTEGER) AS rank_within_type,
       CASE WHEN m = 1 THEN 0.0 ELSE CAST((20000 * (ra - 1) + (m - 1)) // (2 * (m - 1)) AS DOUBLE) / 100 END
         AS percentile_within_type
FROM r ORDER BY total_revenue DESC, store_id LIMIT 500
