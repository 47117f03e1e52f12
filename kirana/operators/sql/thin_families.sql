WITH p AS (SELECT DISTINCT * FROM products)
SELECT psku_code, COUNT(*) AS sku_count FROM p GROUP BY 1 HAVING COUNT(*) < 2
