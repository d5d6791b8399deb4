-- Current sales lines with money as doubles.
SELECT item_id, order_id, material_id, quantity, CAST(unit_price AS DOUBLE) AS unit_price,
       CAST(net_value AS DOUBLE) AS net_value, CAST(discount_pct AS DOUBLE) AS discount_pct, plant
FROM (SELECT * FROM sales_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1) c
