WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
), days AS (SELECT DISTINCT store_id, order_date FROM o),
f AS (SELECT store_id, MIN(order_date) AS first_order_date FROM days GROUP BY 1),
m AS (
    SELECT d.store_id, s.store_type, s.cycle_days, f.first_order_date, d.order_date,
           (d.order_date - f.first_order_date) % s.cycle_days = 0 AS on_cycle
    FROM days d JOIN f USING (store_id) JOIN stores s USING (store_id)
), g AS (
    SELECT store_id, store_type, cycle_days, first_order_date, MAX(order_date) AS last_order_date,
           COUNT(*) AS order_days, COUNT(*) FILTER (WHERE on_cycle) AS on_days
    FROM m GROUP BY 1, 2, 3, 4
)
SELECT store_id, store_type, cycle_days, first_order_date, last_order_date, order_days,
       CAST((last_order_date - first_order_date) // cycle_days + 1 AS BIGINT) AS expected_days,
       CAST((last_order_date - first_order_date) // cycle_days + 1 - on_days AS BIGINT) AS missed_days,
       CAST(order_days - on_days AS BIGINT) AS off_cycle_days
FROM g ORDER BY missed_days DESC, store_id
