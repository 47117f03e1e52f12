WITH once AS (
    SELECT order_id, COUNT(*) AS n, ANY_VALUE(store_id) AS store_id, ANY_VALUE(product_id) AS product_id,
           ANY_VALUE(order_date) AS order_date, ANY_VALUE(quantity) AS quantity, ANY_VALUE(total_value) AS v
    FROM store_orders GROUP BY order_id
), p AS (SELECT DISTINCT product_id, brand FROM products), judged AS (
    SELECT once.*, s.region, p.product_id IS NOT NULL AS known, p.brand,
           quantity >= 1 AND v > 0 AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31' AND s.store_id IS NOT NULL AS valid
    FROM once LEFT JOIN stores s USING (store_id) LEFT JOIN p ON p.product_id = once.product_id
)
SELECT CAST(DATE_TRUNC('month', order_date) AS DATE) AS month, SUM(n * v) AS delivered, SUM((n - 1) * v) AS repeated,
       COALESCE(SUM(v) FILTER (NOT valid), 0) AS rejected, COALESCE(SUM(v) FILTER (valid), 0) AS revenue,
       COUNT(*) FILTER (valid) AS orders,
       COALESCE(SUM(v) FILTER (valid AND NOT known), 0) AS unknown_product,
       COALESCE(SUM(v) FILTER (valid AND known AND brand IS NULL), 0) AS no_brand,
       COALESCE(SUM(v) FILTER (valid AND region IS NULL), 0) AS no_region
FROM judged GROUP BY 1
