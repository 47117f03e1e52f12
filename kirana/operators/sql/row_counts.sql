SELECT 'products' AS table_name, COUNT(*) AS row_count, CAST(100000 AS BIGINT) AS minimum, COUNT(*) >= 100000 AS passed FROM products
UNION ALL SELECT 'stores', COUNT(*), CAST(NULL AS BIGINT), TRUE FROM stores
UNION ALL SELECT 'orders', COUNT(*), CAST(900000000 AS BIGINT), COUNT(*) >= 900000000 FROM store_orders
UNION ALL SELECT 'transactions', COUNT(*), CAST(NULL AS BIGINT), TRUE FROM order_transactions
