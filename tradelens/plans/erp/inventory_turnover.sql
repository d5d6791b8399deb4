-- Stock turnover per plant between 2024-06-11 and 2025-06-10.
WITH v AS (SELECT m.plant, m.movement_type, m.posting_date, m.quantity * t.cost_price AS val,
                  CASE WHEN m.movement_type = '101' THEN 1 ELSE -1 END * m.quantity * t.cost_price AS signed
           FROM (SELECT DISTINCT movement_id, material_id, plant, movement_type, CAST(round(quantity, 0) AS INTEGER) AS quantity, posting_date, batch, storage_location FROM inventory_movements) m JOIN materials t ON m.material_id = t.material_id),
a AS (SELECT plant AS group_value,
             SUM(CASE WHEN posting_date < DATE '2024-06-11' THEN signed ELSE 0 END) AS op,
             SUM(CASE WHEN posting_date <= DATE '2025-06-10' THEN signed ELSE 0 END) AS cl,
             SUM(CASE WHEN movement_type = '601' AND posting_date BETWEEN DATE '2024-06-11' AND DATE '2025-06-10' THEN val ELSE 0 END) AS iss
      FROM v GROUP BY 1)
SELECT group_value, CAST(op AS DOUBLE) AS opening_value, CAST(cl AS DOUBLE) AS closing_value, CAST(iss AS DOUBLE) AS issue_cost,
       (CASE WHEN (op + cl) IS NULL OR (op + cl) = 0 OR (2 * iss) IS NULL THEN NULL ELSE (CASE WHEN (2 * iss < 0) <> (op + cl < 0) THEN -1 ELSE 1 END) * ((abs(CAST((2 * iss) * 100 AS HUGEINT)) * 200 + abs(CAST((op + cl) * 100 AS HUGEINT))) // (2 * abs(CAST((op + cl) * 100 AS HUGEINT)))) / 100.0 END) AS turnover
FROM a
