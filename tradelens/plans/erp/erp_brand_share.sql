-- Revenue and share per brand.
WITH l AS (SELECT c.material_id, c.quantity, c.net_value, m.material_name, m.brand, m.category, m.cost_price
           FROM (SELECT * FROM sales_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1) c LEFT JOIN materials m ON c.material_id = m.material_id),
pm AS (SELECT material_id, material_name, brand, category, SUM(quantity) AS qty, SUM(net_value) AS rev,
              SUM(quantity * cost_price) AS cogs FROM l GROUP BY 1, 2, 3, 4)
, b AS (SELECT brand, SUM(rev) AS rev FROM pm GROUP BY 1), t AS (SELECT SUM(rev) AS tot FROM b)
SELECT brand, CAST(rev AS DOUBLE) AS revenue, (CASE WHEN (tot) IS NULL OR (tot) = 0 OR (rev) IS NULL THEN NULL ELSE (CASE WHEN (rev < 0) <> (tot < 0) THEN -1 ELSE 1 END) * ((abs(CAST((rev) * 100 AS HUGEINT)) * 20000 + abs(CAST((tot) * 100 AS HUGEINT))) // (2 * abs(CAST((tot) * 100 AS HUGEINT)))) / 100.0 END) AS revenue_share_pct FROM b, t
