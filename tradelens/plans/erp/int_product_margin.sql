-- Per material: volume, revenue, cost, profit, margin and rank in brand.
WITH l AS (SELECT c.material_id, c.quantity, c.net_value, m.material_name, m.brand, m.category, m.cost_price
           FROM (SELECT * FROM sales_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1) c LEFT JOIN materials m ON c.material_id = m.material_id),
pm AS (SELECT material_id, material_name, brand, category, SUM(quantity) AS qty, SUM(net_value) AS rev,
              SUM(quantity * cost_price) AS cogs FROM l GROUP BY 1, 2, 3, 4)
SELECT material_id, material_name, brand, category, CAST(qty AS BIGINT) AS total_qty, CAST(rev AS DOUBLE) AS gross_revenue,
       CAST(cogs AS DOUBLE) AS total_cogs, CAST(rev - cogs AS DOUBLE) AS gross_profit, (CASE WHEN (rev) IS NULL OR (rev) = 0 OR (rev - cogs) IS NULL THEN NULL ELSE (CASE WHEN (rev - cogs < 0) <> (rev < 0) THEN -1 ELSE 1 END) * ((abs(CAST((rev - cogs) * 100 AS HUGEINT)) * 20000 + abs(CAST((rev) * 100 AS HUGEINT))) // (2 * abs(CAST((rev) * 100 AS HUGEINT)))) / 100.0 END) AS margin_pct,
       CAST(dense_rank() OVER (PARTITION BY brand ORDER BY rev DESC) AS INTEGER) AS sales_rank_in_brand
FROM pm
