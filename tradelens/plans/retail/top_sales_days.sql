-- Five highest-revenue days over all branches.
WITH paid AS (SELECT * FROM (SELECT DISTINCT * FROM pos_orders) o WHERE total_amount > 0)
SELECT CAST(order_date AS DATE) AS order_date_day, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS avg_ticket
FROM paid GROUP BY 1 ORDER BY revenue DESC, order_date_day ASC LIMIT 5
