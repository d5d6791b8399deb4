-- Per month and channel: volume, revenue, costs, fees, shipping and margin.
WITH j AS (SELECT l.order_id, l.material_id, l.quantity, l.net_value, k.distributor_id, k.order_date,
                  CASE k.distribution_channel WHEN '10' THEN 'GT' WHEN '20' THEN 'MT' WHEN '30' THEN 'Ecommerce' ELSE 'Unknown' END AS channel_name
           FROM (SELECT * FROM sales_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1) l JOIN (SELECT * FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) c WHERE status IS NOT NULL AND status <> 'cancelled') k ON l.order_id = k.order_id)
, s AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, channel_name AS channel, quantity, net_value AS revenue,
         COALESCE(quantity * m.cost_price, 0) AS cogs, 0 AS fees, 0 AS shipping
  FROM j LEFT JOIN materials m ON j.material_id = m.material_id
  UNION ALL
  SELECT CAST(date_trunc('month', order_date) AS DATE), 'Marketplace', quantity, revenue, COALESCE(quantity * m.cost_price, 0),
         COALESCE(platform_fee, 0), COALESCE(shipping_cost, 0)
  FROM (SELECT * FROM ecommerce_orders QUALIFY row_number() OVER (PARTITION BY ecom_order_id ORDER BY loaded_at DESC) = 1) e LEFT JOIN materials m ON e.product_sku = m.material_id
  WHERE status IS NOT NULL AND status <> 'returned'),
a AS (SELECT sales_month, channel, SUM(quantity) AS vol, SUM(revenue) AS rev, SUM(cogs) AS cogs, SUM(fees) AS fees,
             SUM(shipping) AS ship FROM s GROUP BY 1, 2)
SELECT sales_month, channel, CAST(vol AS BIGINT) AS volume, CAST(rev AS DOUBLE) AS revenue, CAST(cogs AS DOUBLE) AS cogs,
       CAST(fees AS DOUBLE) AS fees, CAST(ship AS DOUBLE) AS shipping, CAST(rev - cogs - fees - ship AS DOUBLE) AS margin,
       (CASE WHEN (rev) IS NULL OR (rev) = 0 OR (rev - cogs - fees - ship) IS NULL THEN NULL ELSE (CASE WHEN (rev - cogs - fees - ship < 0) <> (rev < 0) THEN -1 ELSE 1 END) * ((abs(CAST((rev - cogs - fees - ship) * 100 AS HUGEINT)) * 20000 + abs(CAST((rev) * 100 AS HUGEINT))) // (2 * abs(CAST((rev) * 100 AS HUGEINT)))) / 100.0 END) AS margin_pct
FROM a
