-- Known distributors with unrounded credit utilisation.
WITH a AS (SELECT distributor_id, SUM(net_value) AS rev, COUNT(*) AS n, COUNT(DISTINCT customer_id) AS cust
           FROM (SELECT * FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) c WHERE status IS NOT NULL AND status <> 'cancelled') k GROUP BY 1)
SELECT a.distributor_id, d.distributor_name, d.region, CAST(d.credit_limit AS DOUBLE) AS credit_limit,
       CAST(a.rev AS DOUBLE) AS total_revenue, CAST(a.n AS BIGINT) AS order_count, CAST(a.cust AS BIGINT) AS customer_coverage,
       CASE WHEN d.credit_limit = 0 OR d.credit_limit IS NULL THEN NULL
            ELSE CAST(a.rev AS DOUBLE) * 100 / CAST(d.credit_limit AS DOUBLE) END AS credit_utilization_pct
FROM a JOIN distributors d ON a.distributor_id = d.distributor_id ORDER BY total_revenue DESC
