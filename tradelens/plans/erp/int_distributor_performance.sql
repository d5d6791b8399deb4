-- Per distributor: revenue, orders, customers, utilisation and rank in region.
WITH a AS (SELECT distributor_id, SUM(net_value) AS rev, COUNT(*) AS n, COUNT(DISTINCT customer_id) AS cust
           FROM (SELECT * FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) c WHERE status IS NOT NULL AND status <> 'cancelled') k GROUP BY 1)
SELECT a.distributor_id, d.distributor_name, d.region, CAST(d.credit_limit AS DOUBLE) AS credit_limit,
       CAST(a.rev AS DOUBLE) AS total_revenue, CAST(a.n AS BIGINT) AS order_count, CAST(a.cust AS BIGINT) AS customer_coverage,
       (CASE WHEN (d.credit_limit) IS NULL OR (d.credit_limit) = 0 OR (a.rev) IS NULL THEN NULL ELSE (CASE WHEN (a.rev < 0) <> (d.credit_limit < 0) THEN -1 ELSE 1 END) * ((abs(CAST((a.rev) * 100 AS HUGEINT)) * 20000 + abs(CAST((d.credit_limit) * 100 AS HUGEINT))) // (2 * abs(CAST((d.credit_limit) * 100 AS HUGEINT)))) / 100.0 END) AS credit_utilization_pct,
       CAST(dense_rank() OVER (PARTITION BY d.region ORDER BY a.rev DESC) AS INTEGER) AS sales_rank_in_region
FROM a LEFT JOIN distributors d ON a.distributor_id = d.distributor_id
