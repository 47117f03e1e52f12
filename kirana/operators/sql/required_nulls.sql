WITH p AS (SELECT DISTINCT * FROM products)
SELECT COUNT(*) FILTER (WHERE product_id IS NULL OR category IS NULL OR brand IS NULL OR psku IS NULL
                               OR sku IS NULL OR unit_price IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE product_id IS NULL OR category IS NULL OR brand IS NULL OR psku IS NULL
                               OR sku IS NULL OR unit_price IS NULL) = 0 AS passed
FROM p
