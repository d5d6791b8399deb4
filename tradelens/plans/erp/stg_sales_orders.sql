-- Current, non-cancelled sales orders with decoded channel and plant city.
SELECT order_id, customer_id, distributor_id, order_date, sales_org, CASE distribution_channel WHEN '10' THEN 'GT' WHEN '20' THEN 'MT' WHEN '30' THEN 'Ecommerce' ELSE 'Unknown' END AS distribution_channel,
       CAST(net_value AS DOUBLE) AS net_value, currency, status,
       CASE plant WHEN 'TNG' THEN 'Tangerang' WHEN 'SMG' THEN 'Semarang' WHEN 'SBY' THEN 'Surabaya' ELSE plant END AS plant_city
FROM (SELECT * FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) c WHERE status IS NOT NULL AND status <> 'cancelled') k
