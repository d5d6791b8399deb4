-- Revenue, quantity, orders and month share per month, channel and brand.
WITH j AS (SELECT l.order_id, l.material_id, l.quantity, l.net_value, k.distributor_id, k.order_date,
                  CASE k.distribution_channel WHEN '10' THEN 'GT' WHEN '20' THEN 'MT' WHEN '30' THEN 'Ecommerce' ELSE 'Unknown' END AS channel_name
           FROM (SELECT * FROM sales_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1) l JOIN (SELECT * FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) c WHERE status IS NOT NULL AND status <> 'cancelled') k ON l.order_id = k.order_id)
, a AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, channel_name, m.brand,
             SUM(net_value) AS rev, SUM(quantity) AS qty, COUNT(DISTINCT order_id) AS n
      FROM j JOIN materials m ON j.material_id = m.material_id GROUP BY 1, 2, 3)
SELECT order_month, channel_name, brand, CAST(rev AS DOUBLE) AS total_revenue, CAST(qty AS BIGINT) AS total_qty,
       CAST(n AS BIGINT) AS order_count,
       CAST(rev AS DOUBLE) * 100 / CAST(SUM(rev) OVER (PARTITION BY order_month) AS DOUBLE) AS revenue_share
FROM a
