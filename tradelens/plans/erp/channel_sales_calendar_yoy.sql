-- Monthly channel revenue against the same calendar month a year earlier.
WITH lines AS (
    SELECT order_date, CASE distribution_channel WHEN '10' THEN 'GT' WHEN '20' THEN 'MT' WHEN '30' THEN 'Ecommerce' ELSE 'Unknown' END AS channel, net_value AS amount
    FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) c WHERE status <> 'cancelled'
    UNION ALL
    SELECT order_date, 'Ecommerce', revenue
    FROM (SELECT * FROM ecommerce_orders QUALIFY row_number() OVER (PARTITION BY ecom_order_id ORDER BY loaded_at DESC) = 1) c WHERE status <> 'returned'),
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, channel, SUM(amount) AS rev, COUNT(*) AS n FROM lines GROUP BY 1, 2),
p AS (SELECT a.*, b.rev AS old, CAST((a.rev - b.rev) * 100 AS HUGEINT) AS d, CAST(b.rev * 100 AS HUGEINT) AS o
      FROM m a LEFT JOIN m b ON a.channel = b.channel AND a.sales_month = b.sales_month + INTERVAL 1 YEAR)
SELECT sales_month, channel, CAST(rev AS DOUBLE) AS monthly_revenue, n AS order_count, CAST(old AS DOUBLE) AS revenue_year_earlier,
       CASE WHEN o <> 0 THEN sign(d) * sign(o) * ((abs(d) * 20000 + abs(o)) // (2 * abs(o))) / 100.0 END AS yoy_growth_pct
FROM p
