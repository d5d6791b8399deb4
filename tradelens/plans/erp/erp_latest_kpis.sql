-- Headline figures of the latest month.
WITH s AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, CASE distribution_channel WHEN '10' THEN 'GT' WHEN '20' THEN 'MT' WHEN '30' THEN 'Ecommerce' ELSE 'Unknown' END AS channel,
                  SUM(net_value) AS rev, COUNT(*) AS n, 0 AS src FROM (SELECT * FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) c WHERE status IS NOT NULL AND status <> 'cancelled') k GROUP BY 1, 2),
e AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, 'Ecommerce' AS channel,
             SUM(revenue) AS rev, COUNT(*) AS n, 1 AS src
      FROM (SELECT * FROM ecommerce_orders QUALIFY row_number() OVER (PARTITION BY ecom_order_id ORDER BY loaded_at DESC) = 1) c WHERE status IS NOT NULL AND status <> 'returned' GROUP BY 1),
rows AS (SELECT * FROM s UNION ALL SELECT * FROM e)
, m AS (SELECT sales_month, SUM(rev) AS rev, SUM(n) AS n,
             SUM(CASE WHEN channel = 'Ecommerce' THEN rev ELSE 0 END) AS ecom FROM rows GROUP BY 1),
w AS (SELECT *, LAG(rev, 1) OVER (ORDER BY sales_month) AS p1 FROM m)
SELECT sales_month, CAST(rev AS DOUBLE) AS total_revenue, CAST(n AS BIGINT) AS total_orders,
       (CASE WHEN (rev) IS NULL OR (rev) = 0 OR (ecom) IS NULL THEN NULL ELSE (CASE WHEN (ecom < 0) <> (rev < 0) THEN -1 ELSE 1 END) * ((abs(CAST((ecom) * 100 AS HUGEINT)) * 20000 + abs(CAST((rev) * 100 AS HUGEINT))) // (2 * abs(CAST((rev) * 100 AS HUGEINT)))) / 100.0 END) AS ecommerce_share_pct, (CASE WHEN (p1) IS NULL OR (p1) = 0 OR (rev - p1) IS NULL THEN NULL ELSE (CASE WHEN (rev - p1 < 0) <> (p1 < 0) THEN -1 ELSE 1 END) * ((abs(CAST((rev - p1) * 100 AS HUGEINT)) * 20000 + abs(CAST((p1) * 100 AS HUGEINT))) // (2 * abs(CAST((p1) * 100 AS HUGEINT)))) / 100.0 END) AS mom_growth_pct
FROM w ORDER BY sales_month DESC LIMIT 1
