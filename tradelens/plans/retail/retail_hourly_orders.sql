-- Orders per hour of day over all branches.
SELECT CAST(hour(order_date) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS total_orders
FROM (SELECT o.*, b.branch_name FROM (SELECT DISTINCT * FROM pos_orders) o JOIN branches b ON o.branch_id = b.branch_id) ob GROUP BY 1 ORDER BY 1
