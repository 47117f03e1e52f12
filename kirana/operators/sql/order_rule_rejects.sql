WITH o AS (SELECT DISTINCT * FROM store_orders), f AS (
    SELECT o.order_id, list_sort(list_filter([
        CASE WHEN o.order_date IS NULL OR o.order_date < DATE '2023-06-01' OR o.order_date > DATE '2025-12-31' THEN 'date' END,
        CASE WHEN o.quantity IS NULL OR o.quantity < 1 THEN 'quantity' END,
        CASE WHEN s.store_id IS NULL THEN 'store' END,
        CASE WHEN o.total_value IS NULL OR o.total_value <= 0 THEN 'value' END], lambda x: x IS NOT NULL)) AS reasons
    FROM o LEFT JOIN stores s ON o.store_id = s.store_id
)
SELECT order_id, reasons FROM f WHERE len(reasons) > 0
