WITH r AS (SELECT DISTINCT * FROM products),
ids AS (SELECT product_id, COUNT(*) AS n FROM r WHERE product_id IS NOT NULL GROUP BY 1),
skus AS (SELECT sku_code, COUNT(DISTINCT product_id) AS n FROM r WHERE sku_code IS NOT NULL GROUP BY 1),
f AS (
    SELECT r.product_id, r.sku_code, list_sort(list_filter([
        CASE WHEN r.category NOT IN ('Food & Beverages', 'Personal Care', 'Home Care', 'Snacks', 'Baby & Childcare', 'Health')
             THEN 'category' END,
        CASE WHEN ids.n > 1 THEN 'duplicate_id' END,
        CASE WHEN skus.n > 1 THEN 'duplicate_sku' END,
        CASE WHEN r.product_id IS NULL OR r.category IS NULL OR r.sub_category IS NULL OR r.brand IS NULL OR r.psku IS NULL
               OR r.psku_code IS NULL OR r.sku IS NULL OR r.sku_code IS NULL OR r.unit_price IS NULL THEN 'null' END,
        CASE WHEN r.unit_price <= 0 THEN 'price' END], lambda x: x IS NOT NULL)) AS reasons
    FROM r LEFT JOIN ids ON r.product_id = ids.product_id LEFT JOIN skus ON r.sku_code = skus.sku_code
)
SELECT product_id, sku_code, reasons FROM f WHERE len(reasons) > 0
