WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
SELECT CAST(YEAR(order_date) AS INTEGER) AS year, CAST(QUARTER(order_date) AS INTEGER) AS quarter,
       COUNT(*) AS orders, SUM(total_value) AS revenue,
       CAST(SUM(total_value) AS DOUBLE) / COUNT(*) AS avg_order_value,
       CAST(SUM(quantity) AS BIGINT) AS units, COUNT(DISTINCT store_id) AS active_stores,
       COUNT(DISTINCT product_id) AS products_sold
FROM o GROUP BY 1, 2 ORDER BY 1, 2
