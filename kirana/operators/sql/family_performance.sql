WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
SELECT p.psku, p.psku_code, p.category, p.brand, p.sub_brand,
       COUNT(DISTINCT p.sku_code) AS sku_count, CAST(SUM(o.quantity) AS BIGINT) AS total_quantity,
       SUM(o.total_value) AS total_revenue, CAST(SUM(o.total_value) AS DOUBLE) / COUNT(*) AS avg_order_value,
       COUNT(*) AS order_count, COUNT(DISTINCT o.store_id) AS store_penetration,
       MIN(p.unit_price) AS min_sku_price, MAX(p.unit_price) AS max_sku_price
FROM o JOIN p USING (product_id)
GROUP BY 1, 2, 3, 4, 5
ORDER BY total_revenue DESC, psku_code ASC NULLS LAST, psku ASC NULLS LAST
LIMIT 200
