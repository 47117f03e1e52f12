WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
SELECT p.brand, p.category, COUNT(DISTINCT p.psku_code) AS psku_count, COUNT(DISTINCT p.sku_code) AS sku_count,
       SUM(o.total_value) AS revenue, CAST(SUM(o.quantity) AS BIGINT) AS units, COUNT(*) AS orders,
       CAST(SUM(o.total_value) AS DOUBLE) / COUNT(*) AS avg_order_value,
       COUNT(DISTINCT o.store_id) AS store_reach
FROM o JOIN p USING (product_id)
GROUP BY 1, 2 ORDER BY revenue DESC
