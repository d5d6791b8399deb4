-- Ingredients and current stock value per supplier.
WITH cur AS (SELECT * FROM inventory QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_updated DESC) = 1),
v AS (SELECT ingredient_id, SUM(quantity) AS q FROM cur GROUP BY 1)
SELECT g.supplier_id, CAST(COUNT(*) AS BIGINT) AS ingredient_count,
       CAST(COALESCE(SUM(v.q * g.unit_cost), 0) AS DECIMAL(38,4)) AS total_stock_value
FROM ingredients g LEFT JOIN v ON g.ingredient_id = v.ingredient_id GROUP BY 1
