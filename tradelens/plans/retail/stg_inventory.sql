-- Latest stock count per position with ingredient, value and age at 2025-06-11.
WITH cur AS (
  SELECT * FROM inventory QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_updated DESC) = 1)
SELECT c.inventory_id, c.branch_id, c.ingredient_id, g.ingredient_name, g.unit_cost, c.quantity, c.unit,
       c.last_updated, CAST(c.quantity * g.unit_cost AS DECIMAL(21,4)) AS stock_value,
       CAST(epoch_us(TIMESTAMP '2025-06-11 00:00:00') - epoch_us(c.last_updated) AS DOUBLE) / 86400000000.0
         AS days_since_update
FROM cur c LEFT JOIN ingredients g ON c.ingredient_id = g.ingredient_id
