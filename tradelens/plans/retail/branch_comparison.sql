-- Branch totals over all orders with a known branch.
SELECT branch_name, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_revenue, CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS avg_ticket_size, CAST(SUM(customer_count) AS BIGINT) AS total_customers
FROM (SELECT o.*, b.branch_name FROM (SELECT DISTINCT * FROM pos_orders) o JOIN branches b ON o.branch_id = b.branch_id) ob GROUP BY 1
