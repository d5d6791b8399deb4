-- Monthly revenue and orders per channel from sales orders only.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, CASE distribution_channel WHEN '10' THEN 'GT' WHEN '20' THEN 'MT' WHEN '30' THEN 'Ecommerce' ELSE 'Unknown' END AS distribution_channel,
       CAST(SUM(net_value) AS DOUBLE) AS monthly_revenue, CAST(COUNT(*) AS BIGINT) AS order_count
FROM (SELECT * FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) c WHERE status IS NOT NULL AND status <> 'cancelled') k GROUP BY 1, 2
