WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), lines AS (
    SELECT p.category, p.brand, p.psku_code, p.product_id, p.product_id AS sku, o.order_id, o.total_value, o.quantity, o.store_id
    FROM (SELECT DISTINCT * FROM products) p LEFT JOIN o USING (product_id)
), levels AS (
    SELECT 1 AS level, category, NULL AS brand, NULL AS psku_code, NULL AS product_id, * EXCLUDE (category, brand, psku_code, product_id) FROM lines
    UNION ALL SELECT 2, category, brand, NULL, NULL, * EXCLUDE (category, brand, psku_code, product_id) FROM lines
    UNION ALL SELECT 3, category, brand, psku_code, NULL, * EXCLUDE (category, brand, psku_code, product_id) FROM lines
    UNION ALL SELECT 4, category, brand, psku_code, product_id, * EXCLUDE (category, brand, psku_code, product_id) FROM lines
), nodes AS (
    SELECT level, category, brand, psku_code, product_id, COUNT(DISTINCT sku) AS skus, COUNT(order_id) AS orders,
           COALESCE(SUM(total_value), 0) AS revenue, COALESCE(SUM(quantity), 0) AS units, COUNT(DISTINCT store_id) AS stores
    FROM levels GROUP BY ALL
), above AS (
    SELECT level + 1 AS level, category, brand, psku_code, revenue AS parent FROM nodes
)
SELECT n.*, ROUND(100 * CAST(n.revenue AS DOUBLE) / NULLIF(CAST(COALESCE(a.parent, (SELECT SUM(revenue) FROM nodes WHERE level = 1)) AS DOUBLE), 0), 2) AS parent_share
FROM nodes n LEFT JOIN above a
  ON n.level = a.level AND n.category = a.category
 AND (n.level < 3 OR n.brand IS NOT DISTINCT FROM a.brand) AND (n.level < 4 OR n.psku_code = a.psku_code)
