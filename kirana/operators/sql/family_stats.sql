WITH p AS (SELECT DISTINCT * FROM products)
SELECT COUNT(DISTINCT psku_code) AS families, COUNT(*) AS skus,
       CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT psku_code) AS avg_skus_per_family,
       CAST(5000 AS BIGINT) AS min_families, COUNT(DISTINCT psku_code) >= 5000 AS passed
FROM p
