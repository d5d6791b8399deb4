-- Per product: volume, revenue, cost, profit, orders, rank and margin.
WITH l AS (SELECT i.*, p.product_name, p.category, p.cost
           FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN products p ON i.product_id = p.product_id),
a AS (SELECT product_id, product_name, category, SUM(quantity) AS qty, SUM(subtotal) AS rev,
             SUM(quantity * cost) AS cost, SUM(subtotal - quantity * cost) AS profit,
             COUNT(DISTINCT order_id) AS orders, COUNT(quantity) AS lines
      FROM l GROUP BY 1, 2, 3),
perf AS (
SELECT product_id, product_name, category, CAST(qty AS BIGINT) AS total_qty,
       CAST(rev AS DECIMAL(38,2)) AS total_revenue, CAST(cost AS DECIMAL(38,2)) AS total_cost,
       CAST(profit AS DECIMAL(38,2)) AS total_profit, CAST(orders AS BIGINT) AS order_count,
       (CASE WHEN (lines) IS NULL OR (lines) = 0 OR (qty) IS NULL THEN NULL ELSE (CASE WHEN (qty < 0) <> (lines < 0) THEN -1 ELSE 1 END) * ((abs(CAST((qty) * 100 AS HUGEINT)) * 200 + abs(CAST((lines) * 100 AS HUGEINT))) // (2 * abs(CAST((lines) * 100 AS HUGEINT)))) / 100.0 END) AS avg_qty_per_order,
       CAST(dense_rank() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_rank,
       (CASE WHEN (rev) IS NULL OR (rev) = 0 OR (profit) IS NULL THEN NULL ELSE (CASE WHEN (profit < 0) <> (rev < 0) THEN -1 ELSE 1 END) * ((abs(CAST((profit) * 100 AS HUGEINT)) * 20000 + abs(CAST((rev) * 100 AS HUGEINT))) // (2 * abs(CAST((rev) * 100 AS HUGEINT)))) / 100.0 END) AS gross_margin_pct
FROM a)
SELECT * FROM perf
