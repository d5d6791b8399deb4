-- Share of brand revenue from products within 90 days of launch.
WITH j AS (SELECT l.order_id, l.material_id, l.quantity, l.net_value, k.distributor_id, k.order_date,
                  CASE k.distribution_channel WHEN '10' THEN 'GT' WHEN '20' THEN 'MT' WHEN '30' THEN 'Ecommerce' ELSE 'Unknown' END AS channel_name
           FROM (SELECT * FROM sales_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1) l JOIN (SELECT * FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) c WHERE status IS NOT NULL AND status <> 'cancelled') k ON l.order_id = k.order_id)
, a AS (SELECT m.brand, CAST(date_trunc('month', order_date) AS DATE) AS order_month, SUM(net_value) AS rev,
             SUM(CASE WHEN (order_date - m.launch_date) BETWEEN 0 AND 90 THEN net_value ELSE 0 END) AS newrev
      FROM j JOIN materials m ON j.material_id = m.material_id GROUP BY 1, 2)
SELECT brand, order_month, CAST(rev AS DOUBLE) AS revenue, CAST(newrev AS DOUBLE) AS new_product_revenue,
       (CASE WHEN (rev) IS NULL OR (rev) = 0 OR (newrev) IS NULL THEN NULL ELSE (CASE WHEN (newrev < 0) <> (rev < 0) THEN -1 ELSE 1 END) * ((abs(CAST((newrev) * 100 AS HUGEINT)) * 20000 + abs(CAST((rev) * 100 AS HUGEINT))) // (2 * abs(CAST((rev) * 100 AS HUGEINT)))) / 100.0 END) AS launch_share_pct
FROM a
