-- Revenue, cost, profit and margin per brand and category.
WITH l AS (SELECT c.material_id, c.quantity, c.net_value, m.material_name, m.brand, m.category, m.cost_price
           FROM (SELECT * FROM sales_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1) c LEFT JOIN materials m ON c.material_id = m.material_id),
pm AS (SELECT material_id, material_name, brand, category, SUM(quantity) AS qty, SUM(net_value) AS rev,
              SUM(quantity * cost_price) AS cogs FROM l GROUP BY 1, 2, 3, 4)
, b AS (SELECT brand, category, SUM(rev) AS rev, SUM(cogs) AS cogs, SUM(rev - cogs) AS profit FROM pm GROUP BY 1, 2)
SELECT brand, category, CAST(rev AS DOUBLE) AS total_revenue, CAST(cogs AS DOUBLE) AS total_cogs,
       CAST(profit AS DOUBLE) AS total_profit, (CASE WHEN (rev) IS NULL OR (rev) = 0 OR (profit) IS NULL THEN NULL ELSE (CASE WHEN (profit < 0) <> (rev < 0) THEN -1 ELSE 1 END) * ((abs(CAST((profit) * 100 AS HUGEINT)) * 20000 + abs(CAST((rev) * 100 AS HUGEINT))) // (2 * abs(CAST((rev) * 100 AS HUGEINT)))) / 100.0 END) AS gross_margin_pct
FROM b ORDER BY brand ASC NULLS LAST, rev DESC
