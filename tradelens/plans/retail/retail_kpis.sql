-- Headline totals over all paid orders.
WITH paid AS (SELECT * FROM (SELECT DISTINCT * FROM pos_orders) o WHERE total_amount > 0),
t AS (SELECT COALESCE(SUM(total_amount), 0) AS rev, COUNT(*) AS n, COALESCE(SUM(customer_count), 0) AS cust FROM paid)
SELECT CAST(rev AS DECIMAL(38,2)) AS total_revenue, CAST(n AS BIGINT) AS total_orders, CAST(cust AS BIGINT) AS total_customers,
       COALESCE((CASE WHEN (n) IS NULL OR (n) = 0 OR (rev) IS NULL THEN NULL ELSE (CASE WHEN (rev < 0) <> (n < 0) THEN -1 ELSE 1 END) * ((abs(CAST((rev) * 100 AS HUGEINT)) * 2 + abs(CAST((n) * 100 AS HUGEINT))) // (2 * abs(CAST((n) * 100 AS HUGEINT)))) / 1.0 END), 0.0) AS avg_ticket_size FROM t
