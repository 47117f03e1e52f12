SELECT MIN(order_date) AS min_date, MAX(order_date) AS max_date,
       DATE '2023-06-01' AS expected_start, DATE '2025-12-31' AS expected_end,
       COALESCE(MIN(order_date) = DATE '2023-06-01' AND MAX(order_date) = DATE '2025-12-31', FALSE) AS passed
FROM store_orders
