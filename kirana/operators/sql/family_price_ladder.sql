WITH p AS (SELECT DISTINCT * FROM products)
SELECT psku, psku_code, category, brand, sub_brand, COUNT(DISTINCT sku_code) AS sku_variants,
       MIN(unit_price) AS min_price, MAX(unit_price) AS max_price,
       CAST(SUM(unit_price) AS DOUBLE) / COUNT(unit_price) AS avg_price,
       CASE WHEN MIN(unit_price) > 0 THEN
         CAST((200 * CAST(MAX(unit_price) * 100 AS HUGEINT) + CAST(MIN(unit_price) * 100 AS HUGEINT))
              // (2 * CAST(MIN(unit_price) * 100 AS HUGEINT)) AS DOUBLE) / 100 END AS price_range_ratio,
       MIN(weight_value) AS min_weight, MAX(weight_value) AS max_weight,
       STRING_AGG(DISTINCT weight_unit, ', ' ORDER BY weight_unit) AS units_used
FROM p GROUP BY 1, 2, 3, 4, 5
HAVING COUNT(DISTINCT sku_code) >= 5
ORDER BY sku_variants DESC, psku_code ASC NULLS LAST, psku ASC NULLS LAST
LIMIT 200
