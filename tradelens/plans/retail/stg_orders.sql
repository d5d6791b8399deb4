-- Paid orders once each, with calendar day, hour and ISO weekday.
SELECT order_id, branch_id, order_date, CAST(order_date AS DATE) AS order_date_day,
       CAST(hour(order_date) AS INTEGER) AS order_hour, CAST(isodow(order_date) AS INTEGER) AS day_of_week,
       customer_count, payment_type, total_amount
FROM (SELECT DISTINCT * FROM pos_orders) o
WHERE total_amount > 0
