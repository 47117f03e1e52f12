WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
SELECT s.state, s.city, SUM(o.total_value) AS revenue, COUNT(*) AS orders, COUNT(DISTINCT o.store_id) AS stores
FROM o JOIN stores s USING (store_id) GROUP BY 1, 2 ORDER BY revenue DESC
