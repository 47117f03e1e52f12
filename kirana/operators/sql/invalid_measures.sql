WITH o AS (SELECT DISTINCT * FROM store_orders)
SELECT COUNT(*) FILTER (WHERE quantity < 1) AS bad_quantity, COUNT(*) FILTER (WHERE total_value <= 0) AS bad_value,
       COUNT(*) FILTER (WHERE quantity < 1) = 0 AND COUNT(*) FILTER (WHERE total_value <= 0) = 0 AS passed
FROM o
