WITH o AS (
    SELECT DISTINCT * FROM store_orders
    WHERE quantity >= 1 AND total_value > 0
      AND order_date BETWEEN DATE '2023-06-01' AND DATE '2025-12-31'
      AND store_id IN (SELECT store_id FROM stores)
)
, g AS (
    SELECT SUM(CASE WHEN s.store_type = 'Mobile' THEN o.total_value END) AS sl,
           COUNT(*) FILTER (WHERE s.store_type = 'Mobile') AS nl,
           SUM(CASE WHEN s.store_type = 'Supermarket' THEN o.total_value END) AS sh,
           COUNT(*) FILTER (WHERE s.store_type = 'Supermarket') AS nh
    FROM o JOIN stores s USING (store_id)
), a AS (
    SELECT *, CASE WHEN nl > 0 AND nh > 0 THEN CAST(sl AS DOUBLE) / nl END AS low_aov,
              CASE WHEN nl > 0 AND nh > 0 THEN CAST(sh AS DOUBLE) / nh END AS high_aov
    FROM g
)
SELECT 'Mobile' AS low_type, 'Supermarket' AS high_type, low_aov, high_aov, low_aov / high_aov AS ratio,
       CASE WHEN nl = 0 OR nh = 0 THEN 'skipped' WHEN sl * nh <= 0.5 * sh * nl THEN 'pass' ELSE 'fail' END AS status
FROM a
