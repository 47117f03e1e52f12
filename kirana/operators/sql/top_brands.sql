WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
SELECT p.brand, SUM(o.total_value) AS revenue FROM o JOIN p USING (product_id)
GROUP BY 1 ORDER BY revenue DESC, brand ASC NULLS LAST LIMIT 10
