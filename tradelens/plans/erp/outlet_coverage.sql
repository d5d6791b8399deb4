-- Share of the region's ordering customers served by each distributor.
WITH j AS (SELECT k.distributor_id, k.customer_id, d.distributor_name, d.region
           FROM (SELECT * FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) c WHERE status IS NOT NULL AND status <> 'cancelled') k JOIN distributors d ON k.distributor_id = d.distributor_id),
s AS (SELECT distributor_id, distributor_name, region, COUNT(DISTINCT customer_id) AS served FROM j GROUP BY 1, 2, 3),
r AS (SELECT region, COUNT(DISTINCT customer_id) AS total FROM j GROUP BY 1)
SELECT s.distributor_id, s.distributor_name, s.region, CAST(s.served AS BIGINT) AS served_customers,
       CAST(r.total AS BIGINT) AS region_customers, (CASE WHEN (r.total) IS NULL OR (r.total) = 0 OR (s.served) IS NULL THEN NULL ELSE (CASE WHEN (s.served < 0) <> (r.total < 0) THEN -1 ELSE 1 END) * ((abs(CAST((s.served) * 100 AS HUGEINT)) * 20000 + abs(CAST((r.total) * 100 AS HUGEINT))) // (2 * abs(CAST((r.total) * 100 AS HUGEINT)))) / 100.0 END) AS coverage_pct
FROM s LEFT JOIN r ON s.region IS NOT DISTINCT FROM r.region
