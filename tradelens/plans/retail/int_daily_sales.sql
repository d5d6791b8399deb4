-- Paid orders per day and branch.
WITH paid AS (SELECT * FROM (SELECT DISTINCT * FROM pos_orders) o WHERE total_amount > 0),
d AS (SELECT CAST(order_date AS DATE) AS order_date_day, branch_id, SUM(total_amount) AS rev,
             COUNT(*) AS n, SUM(customer_count) AS cust FROM paid GROUP BY 1, 2)
SELECT d.order_date_day, d.branch_id, b.branch_name, CAST(d.rev AS DECIMAL(38,2)) AS daily_revenue,
       CAST(d.n AS BIGINT) AS daily_orders, CAST(d.cust AS BIGINT) AS daily_customers
FROM d LEFT JOIN branches b ON d.branch_id = b.branch_id
