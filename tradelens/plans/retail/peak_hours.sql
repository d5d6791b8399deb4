-- Orders and mean amount per branch name and hour.
SELECT branch_name, CAST(hour(order_date) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS avg_amount
FROM (SELECT o.*, b.branch_name FROM (SELECT DISTINCT * FROM pos_orders) o JOIN branches b ON o.branch_id = b.branch_id) ob GROUP BY 1, 2 ORDER BY 1, 3 DESC
