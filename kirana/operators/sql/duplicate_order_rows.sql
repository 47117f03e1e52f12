WITH per AS (SELECT order_date, order_id, COUNT(*) AS n FROM store_orders GROUP BY 1, 2)
SELECT order_date, COUNT(*) FILTER (WHERE n > 1) AS repeated_orders,
       CAST(SUM(CASE WHEN n > 1 THEN n - 1 ELSE 0 END) AS BIGINT) AS extra_rows, CAST(SUM(n) AS BIGINT) AS total_rows
FROM per GROUP BY 1 HAVING COUNT(*) FILTER (WHERE n > 1) > 0 ORDER BY 1
