-- Dead stock, with its number of positions and total value on every row.
WITH dead AS (SELECT * FROM {mart_inventory_optimization} o WHERE dead_stock_flag)
SELECT material_id, material_name, plant, current_quantity, inventory_value, stock_age_days,
       (SELECT COUNT(*) FROM dead) AS dead_stock_count, (SELECT SUM(inventory_value) FROM dead) AS dead_stock_value
FROM dead
