-- Per material, channel and month, with brand cumulative revenue.
WITH j AS (SELECT l.order_id, l.material_id, l.quantity, l.net_value, k.distributor_id, k.order_date,
                  CASE k.distribution_channel WHEN '10' THEN 'GT' WHEN '20' THEN 'MT' WHEN '30' THEN 'Ecommerce' ELSE 'Unknown' END AS channel_name
           FROM (SELECT * FROM sales_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1) l JOIN (SELECT * FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) c WHERE status IS NOT NULL AND status <> 'cancelled') k ON l.order_id = k.order_id)
, a AS (SELECT j.material_id, m.brand, m.category, m.subcategory, channel_name,
             CAST(date_trunc('month', order_date) AS DATE) AS order_month, SUM(quantity) AS qty, SUM(net_value) AS rev,
             SUM(quantity * m.cost_price) AS cogs
      FROM j JOIN materials m ON j.material_id = m.material_id GROUP BY 1, 2, 3, 4, 5, 6)
SELECT material_id, brand, category, subcategory, channel_name, order_month, CAST(qty AS BIGINT) AS total_qty,
       CAST(rev AS DOUBLE) AS total_revenue, CAST(cogs AS DOUBLE) AS total_cogs, CAST(rev - cogs AS DOUBLE) AS gross_profit,
       (CASE WHEN (rev) IS NULL OR (rev) = 0 OR (rev - cogs) IS NULL THEN NULL ELSE (CASE WHEN (rev - cogs < 0) <> (rev < 0) THEN -1 ELSE 1 END) * ((abs(CAST((rev - cogs) * 100 AS HUGEINT)) * 20000 + abs(CAST((rev) * 100 AS HUGEINT))) // (2 * abs(CAST((rev) * 100 AS HUGEINT)))) / 100.0 END) AS gross_margin_pct,
       CAST(SUM(rev) OVER (PARTITION BY brand ORDER BY order_month RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_revenue
FROM a
