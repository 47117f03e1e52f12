WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
SELECT p.sku, p.sku_code, p.brand, p.sub_brand, p.category, p.sub_category, p.psku, p.unit_price,
       SUM(o.total_value) AS revenue, CAST(SUM(o.quantity) AS BIGINT) AS units_sold,
       COUNT(*) AS order_count, CAST(SUM(o.total_value) AS DOUBLE) / COUNT(*) AS avg_order_value,
       COUNT(DISTINCT o.store_id) AS store_penetration
FROM o JOIN p USING (product_id)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
ORDER BY revenue DESC, sku_code ASC NULLS LAST, sku ASC NULLS LAST
LIMIT 100
