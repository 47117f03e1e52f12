WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
, g AS (SELECT p.category, SUM(o.total_value) AS revenue FROM o JOIN p USING (product_id) GROUP BY 1),
c AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS a, CAST(SUM(revenue) OVER () * 100 AS HUGEINT) AS b FROM g)
SELECT category, revenue, CAST((20000 * a + b) // (2 * b) AS DOUBLE) / 100 AS pct FROM c ORDER BY revenue DESC
