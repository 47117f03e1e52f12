WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
, g AS (
    SELECT s.store_type, p.brand, p.psku, p.sku, SUM(o.total_value) AS revenue,
           CAST(SUM(o.quantity) AS BIGINT) AS units_sold, COUNT(*) AS order_count
    FROM o JOIN stores s USING (store_id) JOIN p USING (product_id) GROUP BY 1, 2, 3, 4
), r AS (SELECT *, CAST(RANK() OVER (PARTITION BY store_type ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM g)
SELECT * FROM r WHERE revenue_rank <= 20 ORDER BY store_type, revenue_rank
