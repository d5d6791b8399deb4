-- Daily revenue per branch name over all orders with a known branch.
SELECT CAST(order_date AS DATE) AS order_date_day, branch_name, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS daily_revenue
FROM (SELECT o.*, b.branch_name FROM (SELECT DISTINCT * FROM pos_orders) o JOIN branches b ON o.branch_id = b.branch_id) ob GROUP BY 1, 2 ORDER BY 1 DESC, 2
