SELECT 'store_orders.store_id -> stores' AS relation, COUNT(DISTINCT o.order_id) AS orphan_count,
       COUNT(DISTINCT o.order_id) = 0 AS passed
FROM store_orders o
WHERE o.store_id IS NULL OR NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = o.store_id)
UNION ALL
SELECT 'order_transactions.order_id -> store_orders', COUNT(*), COUNT(*) = 0
FROM order_transactions t
WHERE t.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = t.order_id)
