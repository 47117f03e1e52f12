WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0 AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
), p AS (SELECT DISTINCT product_id, unit_price FROM products WHERE unit_price > 0), lines AS (
    SELECT o.store_id, s.avg_sales_multiplier AS m, o.quantity, o.total_value,
           CAST(o.quantity AS DECIMAL(10, 0)) * p.unit_price * s.avg_sales_multiplier AS list_value
    FROM o JOIN stores s USING (store_id) LEFT JOIN p ON p.product_id = o.product_id
    WHERE s.avg_sales_multiplier > 0
), sums AS (
    SELECT store_id, COUNT(*) AS orders, AVG(quantity) AS mean_quantity, 8 * CAST(ANY_VALUE(m) AS DOUBLE) AS l,
           COUNT(*) FILTER (list_value IS NULL) AS unpriced,
           CAST(SUM(total_value) FILTER (list_value IS NOT NULL) AS DOUBLE) / CAST(SUM(list_value) AS DOUBLE) AS price_factor,
           COUNT(*) FILTER (total_value < 0.85 * list_value - 0.005 OR total_value > 1.15 * list_value + 0.005) AS out_of_range
    FROM lines GROUP BY store_id
)
SELECT store_id, orders, mean_quantity, l + EXP(-l) AS expected_quantity, unpriced, price_factor, out_of_range,
       out_of_range = 0 AND ABS(mean_quantity - l - EXP(-l)) <= 5 * SQRT(l / orders) AS passed
FROM sums
