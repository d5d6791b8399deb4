-- Amount per payment type as stored.
SELECT payment_type, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_amount FROM (SELECT o.*, b.branch_name FROM (SELECT DISTINCT * FROM pos_orders) o JOIN branches b ON o.branch_id = b.branch_id) ob GROUP BY 1
