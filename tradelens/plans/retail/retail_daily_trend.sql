-- Revenue per calendar day over all branches.
SELECT CAST(order_date AS DATE) AS order_date_day, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue
FROM (SELECT o.*, b.branch_name FROM (SELECT DISTINCT * FROM pos_orders) o JOIN branches b ON o.branch_id = b.branch_id) ob GROUP BY 1 ORDER BY 1
