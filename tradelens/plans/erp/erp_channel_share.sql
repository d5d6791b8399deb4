-- All-time revenue and share per channel, marketplace sales counted as e-commerce.
WITH s AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, CASE distribution_channel WHEN '10' THEN 'GT' WHEN '20' THEN 'MT' WHEN '30' THEN 'Ecommerce' ELSE 'Unknown' END AS channel,
                  SUM(net_value) AS rev, COUNT(*) AS n, 0 AS src FROM (SELECT * FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) c WHERE status IS NOT NULL AND status <> 'cancelled') k GROUP BY 1, 2),
e AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, 'Ecommerce' AS channel,
             SUM(revenue) AS rev, COUNT(*) AS n, 1 AS src
      FROM (SELECT * FROM ecommerce_orders QUALIFY row_number() OVER (PARTITION BY ecom_order_id ORDER BY loaded_at DESC) = 1) c WHERE status IS NOT NULL AND status <> 'returned' GROUP BY 1),
rows AS (SELECT * FROM s UNION ALL SELECT * FROM e)
, c AS (SELECT channel, SUM(rev) AS rev FROM rows GROUP BY 1), t AS (SELECT SUM(rev) AS tot FROM c)
SELECT channel, CAST(rev AS DOUBLE) AS revenue, (CASE WHEN (tot) IS NULL OR (tot) = 0 OR (rev) IS NULL THEN NULL ELSE (CASE WHEN (rev < 0) <> (tot < 0) THEN -1 ELSE 1 END) * ((abs(CAST((rev) * 100 AS HUGEINT)) * 20000 + abs(CAST((tot) * 100 AS HUGEINT))) // (2 * abs(CAST((tot) * 100 AS HUGEINT)))) / 100.0 END) AS revenue_share_pct FROM c, t
