-- Per distributor and month: revenue, orders, products, order value.
WITH j AS (SELECT l.order_id, l.material_id, l.quantity, l.net_value, k.distributor_id, k.order_date,
                  CASE k.distribution_channel WHEN '10' THEN 'GT' WHEN '20' THEN 'MT' WHEN '30' THEN 'Ecommerce' ELSE 'Unknown' END AS channel_name
           FROM (SELECT * FROM sales_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1) l JOIN (SELECT * FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) c WHERE status IS NOT NULL AND status <> 'cancelled') k ON l.order_id = k.order_id)
SELECT distributor_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(SUM(net_value) AS DOUBLE) AS total_revenue,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders, CAST(COUNT(DISTINCT material_id) AS BIGINT) AS unique_products,
       CAST(SUM(net_value) AS DOUBLE) / COUNT(DISTINCT order_id) AS avg_order_value
FROM j GROUP BY 1, 2
