-- Paid revenue and orders by ISO weekday and hour.
SELECT CAST(isodow(order_date) AS INTEGER) AS day_of_week, CAST(hour(order_date) AS INTEGER) AS hour,
       isodow(order_date) IN (6, 7) AS is_weekend, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS order_count
FROM (SELECT DISTINCT * FROM pos_orders) o WHERE total_amount > 0 GROUP BY 1, 2, 3
