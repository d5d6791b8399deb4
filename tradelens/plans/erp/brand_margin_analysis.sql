-- Per brand and category, unrounded gross margin.
WITH l AS (SELECT c.quantity, c.net_value, m.brand, m.category, m.cost_price
           FROM (SELECT * FROM sales_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1) c JOIN materials m ON c.material_id = m.material_id),
bma AS (SELECT brand, category, SUM(quantity) AS qty, SUM(net_value) AS rev, SUM(quantity * cost_price) AS cost
        FROM l GROUP BY 1, 2)
SELECT brand, category, CAST(qty AS BIGINT) AS total_qty, CAST(rev AS DOUBLE) AS gross_revenue, CAST(cost AS DOUBLE) AS total_cost,
       CAST(rev - cost AS DOUBLE) AS gross_profit,
       CASE WHEN rev = 0 THEN NULL ELSE CAST(rev - cost AS DOUBLE) * 100 / CAST(rev AS DOUBLE) END AS gross_margin_pct
FROM bma
