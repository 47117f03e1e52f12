WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
, g AS (
    SELECT s.store_type, p.category, COUNT(DISTINCT o.product_id) AS unique_products,
           COUNT(DISTINCT p.psku_code) AS unique_pskus, CAST(SUM(o.quantity) AS BIGINT) AS units_sold,
           SUM(o.total_value) AS revenue, COUNT(*) AS orders
    FROM o JOIN stores s USING (store_id) JOIN p USING (product_id)
    GROUP BY 1, 2
), c AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS a, CAST(SUM(revenue) OVER (PARTITION BY store_type) * 100 AS HUGEINT) AS b FROM g)
SELECT store_type, category, unique_products, unique_pskus, units_sold, revenue, orders,
       CAST(revenue AS DOUBLE) / orders AS avg_order_value,
       CAST((20000 * a + b) // (2 * b) AS DOUBLE) / 100 AS category_share_pct
FROM c ORDER BY store_type, revenue DESC
