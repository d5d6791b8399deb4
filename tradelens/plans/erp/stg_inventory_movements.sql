-- Movements once each, quantity rounded half away from zero.
SELECT * FROM (SELECT DISTINCT movement_id, material_id, plant, movement_type, CAST(round(quantity, 0) AS INTEGER) AS quantity, posting_date, batch, storage_location FROM inventory_movements) m
