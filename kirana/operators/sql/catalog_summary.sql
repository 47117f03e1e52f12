WITH p AS (SELECT DISTINCT * FROM products)
SELECT category, COUNT(*) AS skus, COUNT(DISTINCT psku_code) AS families,
       CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT psku_code) AS skus_per_family
FROM p GROUP BY 1 ORDER BY skus DESC
