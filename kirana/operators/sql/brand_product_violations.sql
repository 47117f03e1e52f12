WITH p AS (SELECT DISTINCT * FROM products)
SELECT p.product_id, p.sku_code, p.brand, p.category,
       CASE WHEN r.brand IS NULL THEN 'unmapped' ELSE 'category' END AS reason
FROM p LEFT JOIN brand_rules r ON p.brand = r.brand
WHERE r.brand IS NULL OR NOT COALESCE(list_contains(r.categories, p.category), FALSE)
