-- Materials with unit margin, margin percent and segment.
SELECT material_id, material_name, brand, category, subcategory, CAST(unit_price AS DOUBLE) AS unit_price,
       CAST(cost_price AS DOUBLE) AS cost_price, CAST(unit_price - cost_price AS DOUBLE) AS unit_margin,
       (CASE WHEN (unit_price) IS NULL OR (unit_price) = 0 OR (unit_price - cost_price) IS NULL THEN NULL ELSE (CASE WHEN (unit_price - cost_price < 0) <> (unit_price < 0) THEN -1 ELSE 1 END) * ((abs(CAST((unit_price - cost_price) * 100 AS HUGEINT)) * 20000 + abs(CAST((unit_price) * 100 AS HUGEINT))) // (2 * abs(CAST((unit_price) * 100 AS HUGEINT)))) / 100.0 END) AS margin_pct,
       CASE WHEN unit_price >= 100000 THEN 'premium' WHEN unit_price >= 40000 THEN 'mid' ELSE 'mass' END AS segment,
       uom, weight_gram, is_active, launch_date
FROM materials
