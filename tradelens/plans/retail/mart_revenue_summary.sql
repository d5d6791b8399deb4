-- Monthly revenue per branch name with running total and growth on the previous row.
WITH paid AS (SELECT * FROM (SELECT DISTINCT * FROM pos_orders) o WHERE total_amount > 0),
d AS (SELECT CAST(order_date AS DATE) AS day, branch_id, SUM(total_amount) AS rev, COUNT(*) AS n,
             SUM(customer_count) AS cust FROM paid GROUP BY 1, 2),
dn AS (SELECT d.*, b.branch_name FROM d LEFT JOIN branches b ON d.branch_id = b.branch_id),
m AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, branch_name, SUM(rev) AS rev, SUM(n) AS n,
             SUM(cust) AS cust FROM dn GROUP BY 1, 2),
w AS (SELECT *, LAG(rev) OVER (PARTITION BY branch_name ORDER BY month) AS prev,
             SUM(rev) OVER (PARTITION BY branch_name ORDER BY month
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM m)
SELECT month, branch_name, CAST(rev AS DECIMAL(38,2)) AS monthly_revenue, CAST(n AS BIGINT) AS monthly_orders,
       CAST(cust AS BIGINT) AS monthly_customers, (CASE WHEN (n) IS NULL OR (n) = 0 OR (rev) IS NULL THEN NULL ELSE (CASE WHEN (rev < 0) <> (n < 0) THEN -1 ELSE 1 END) * ((abs(CAST((rev) * 100 AS HUGEINT)) * 2 + abs(CAST((n) * 100 AS HUGEINT))) // (2 * abs(CAST((n) * 100 AS HUGEINT)))) / 1.0 END) AS avg_ticket_size,
       CAST(run AS DECIMAL(38,2)) AS running_total_revenue, (CASE WHEN (prev) IS NULL OR (prev) = 0 OR (rev - prev) IS NULL THEN NULL ELSE (CASE WHEN (rev - prev < 0) <> (prev < 0) THEN -1 ELSE 1 END) * ((abs(CAST((rev - prev) * 100 AS HUGEINT)) * 20000 + abs(CAST((prev) * 100 AS HUGEINT))) // (2 * abs(CAST((prev) * 100 AS HUGEINT)))) / 100.0 END) AS mom_growth_pct
FROM w ORDER BY month DESC, branch_name ASC NULLS LAST
