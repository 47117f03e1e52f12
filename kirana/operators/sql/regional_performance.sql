WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
SELECT s.region, s.state, COUNT(DISTINCT o.store_id) AS store_count, COUNT(*) AS total_orders,
       SUM(o.total_value) AS total_revenue, CAST(SUM(o.total_value) AS DOUBLE) / COUNT(*) AS avg_order_value,
       CAST(SUM(o.quantity) AS BIGINT) AS total_units, COUNT(DISTINCT o.product_id) AS unique_products,
       COUNT(DISTINCT p.brand) AS unique_brands,
       CAST((2 * CAST(SUM(o.total_value) * 100 AS HUGEINT) + COUNT(DISTINCT o.store_id))
            // (2 * COUNT(DISTINCT o.store_id)) AS DOUBLE) / 100 AS revenue_per_store
FROM o JOIN stores s USING (store_id) JOIN p USING (product_id)
GROUP BY 1, 2 ORDER BY total_revenue DESC
