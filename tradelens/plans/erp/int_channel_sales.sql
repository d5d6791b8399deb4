-- Monthly channel revenue, marketplace stacked as a second Ecommerce row.
WITH s AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, CASE distribution_channel WHEN '10' THEN 'GT' WHEN '20' THEN 'MT' WHEN '30' THEN 'Ecommerce' ELSE 'Unknown' END AS channel,
                  SUM(net_value) AS rev, COUNT(*) AS n, 0 AS src FROM (SELECT * FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) c WHERE status IS NOT NULL AND status <> 'cancelled') k GROUP BY 1, 2),
e AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, 'Ecommerce' AS channel,
             SUM(revenue) AS rev, COUNT(*) AS n, 1 AS src
      FROM (SELECT * FROM ecommerce_orders QUALIFY row_number() OVER (PARTITION BY ecom_order_id ORDER BY loaded_at DESC) = 1) c WHERE status IS NOT NULL AND status <> 'returned' GROUP BY 1),
rows AS (SELECT * FROM s UNION ALL SELECT * FROM e)
SELECT sales_month, channel, CAST(rev AS DOUBLE) AS monthly_revenue, CAST(n AS BIGINT) AS order_count,
       (CASE WHEN (SUM(rev) OVER (PARTITION BY sales_month)) IS NULL OR (SUM(rev) OVER (PARTITION BY sales_month)) = 0 OR (rev) IS NULL THEN NULL ELSE (CASE WHEN (rev < 0) <> (SUM(rev) OVER (PARTITION BY sales_month) < 0) THEN -1 ELSE 1 END) * ((abs(CAST((rev) * 100 AS HUGEINT)) * 20000 + abs(CAST((SUM(rev) OVER (PARTITION BY sales_month)) * 100 AS HUGEINT))) // (2 * abs(CAST((SUM(rev) OVER (PARTITION BY sales_month)) * 100 AS HUGEINT)))) / 100.0 END) AS channel_share_pct,
       (CASE WHEN (LAG(rev, 12) OVER (PARTITION BY channel ORDER BY sales_month, src)) IS NULL OR (LAG(rev, 12) OVER (PARTITION BY channel ORDER BY sales_month, src)) = 0 OR (rev - LAG(rev, 12) OVER (PARTITION BY channel ORDER BY sales_month, src)) IS NULL THEN NULL ELSE (CASE WHEN (rev - LAG(rev, 12) OVER (PARTITION BY channel ORDER BY sales_month, src) < 0) <> (LAG(rev, 12) OVER (PARTITION BY channel ORDER BY sales_month, src) < 0) THEN -1 ELSE 1 END) * ((abs(CAST((rev - LAG(rev, 12) OVER (PARTITION BY channel ORDER BY sales_month, src)) * 100 AS HUGEINT)) * 20000 + abs(CAST((LAG(rev, 12) OVER (PARTITION BY channel ORDER BY sales_month, src)) * 100 AS HUGEINT))) // (2 * abs(CAST((LAG(rev, 12) OVER (PARTITION BY channel ORDER BY sales_month, src)) * 100 AS HUGEINT)))) / 100.0 END) AS yoy_growth_pct
FROM rows
