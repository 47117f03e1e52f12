WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), p AS (SELECT DISTINCT * FROM products)
, bc AS (
    SELECT DISTINCT o.store_id, o.order_date, p.category FROM o JOIN p USING (product_id)
), n AS (SELECT COUNT(*) AS baskets FROM (SELECT DISTINCT store_id, order_date FROM o))
SELECT a.category AS category_1, b.category AS category_2, COUNT(*) AS co_occurrence_count,
       CAST((20000 * COUNT(*) + MAX(n.baskets)) // (2 * MAX(n.baskets)) AS DOUBLE) / 100 AS co_occurrence_pct
FROM bc a JOIN bc b ON a.store_id = b.store_id AND a.order_date = b.order_date
  AND a.category < b.category
CROSS JOIN n
GROUP BY 1, 2 ORDER BY co_occurrence_count DESC, category_1, category_2 LIMIT 50
