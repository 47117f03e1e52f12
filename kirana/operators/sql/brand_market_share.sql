WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
, g AS (
    SELECT p.category, p.brand, SUM(o.total_value) AS revenue, COUNT(*) AS orders,
           CAST(SUM(o.quantity) AS BIGINT) AS units
    FROM o JOIN p USING (product_id) GROUP BY 1, 2
), c AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS a, CAST(SUM(revenue) OVER (PARTITION BY category) * 100 AS HUGEINT) AS b FROM g)
SELECT category, brand, revenue, orders, units,
       CAST((20000 * a + b) // (2 * b) AS DOUBLE) / 100 AS category_market_share_pct,
       CAST(RANK() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank_in_category
FROM c ORDER BY category, revenue DESC
