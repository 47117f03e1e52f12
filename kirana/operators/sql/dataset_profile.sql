SELECT 'products' AS table_name, COUNT(*) AS total_rows, COUNT(DISTINCT psku_code) AS unique_pskus,
       COUNT(DISTINCT sku_code) AS unique_skus, CAST(MIN(unit_price) AS DECIMAL(12,2)) AS min_price,
       CAST(MAX(unit_price) AS DECIMAL(12,2)) AS max_price, CAST(SUM(unit_price) AS DOUBLE) / COUNT(unit_price) AS avg_price,
       CAST(NULL AS INTEGER) AS date_range_days, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date
FROM products
UNION ALL
SELECT 'stores', COUNT(*), NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM stores
UNION ALL
SELECT 'orders', COUNT(*), NULL, NULL, CAST(MIN(total_value) AS DECIMAL(12,2)), CAST(MAX(total_value) AS DECIMAL(12,2)),
       CAST(SUM(total_value) AS DOUBLE) / COUNT(total_value),
       CAST(MAX(order_date) - MIN(order_date) + 1 AS INTEGER), MIN(order_date), MAX(order_date)
FROM store_orders
UNION ALL
SELECT 'transactions', COUNT(*), NULL, NULL, CAST(MIN(value) AS DECIMAL(12,2)), CAST(MAX(value) AS DECIMAL(12,2)),
       CAST(SUM(value) AS DOUBLE) / COUNT(value),
       CAST(MAX(date) - MIN(date) + 1 AS INTEGER), MIN(date), MAX(date)
FROM order_transactions
