WITH r AS (SELECT DISTINCT * FROM stores),
ids AS (SELECT store_id, COUNT(*) AS n FROM r WHERE store_id IS NOT NULL GROUP BY 1)
SELECT r.* FROM r LEFT JOIN ids ON r.store_id = ids.store_id
WHERE r.store_id IS NOT NULL AND r.store_type IS NOT NULL AND r.cycle_days IS NOT NULL AND r.avg_sales_multiplier IS NOT NULL
  AND r.store_type IN ('Hypermarket', 'Supermarket', 'Large', 'Medium', 'Small', 'Mobile')
  AND r.cycle_days IN (5, 6, 7) AND r.avg_sales_multiplier > 0 AND r.avg_sales_multiplier <= 2.5
  AND COALESCE(ids.n, 1) <= 1
