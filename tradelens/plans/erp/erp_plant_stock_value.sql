-- Inventory value on hand per plant.
WITH b AS (SELECT material_id, plant,
                  SUM(CASE WHEN movement_type = '101' THEN quantity ELSE -quantity END) AS q,
                  MAX(CASE WHEN movement_type = '101' THEN posting_date END) AS last_receipt
           FROM (SELECT DISTINCT movement_id, material_id, plant, movement_type, CAST(round(quantity, 0) AS INTEGER) AS quantity, posting_date, batch, storage_location FROM inventory_movements) m GROUP BY 1, 2),
aging AS (
SELECT b.material_id, b.plant, CAST(b.q AS BIGINT) AS current_quantity, m.material_name, m.brand, m.category,
       CAST(m.cost_price AS DOUBLE) AS cost_price, CAST(b.q * m.cost_price AS DOUBLE) AS inventory_value,
       b.last_receipt AS last_receipt_date,
       CAST(COALESCE(DATE '2025-06-11' - b.last_receipt, 15) AS INTEGER) AS stock_age_days
FROM b LEFT JOIN materials m ON b.material_id = m.material_id WHERE b.q > 0),
aged AS (SELECT *, CASE WHEN stock_age_days <= 30 THEN '0-30 days' WHEN stock_age_days <= 60 THEN '31-60 days'
                        WHEN stock_age_days <= 90 THEN '61-90 days' ELSE '90+ days' END AS age_bucket FROM aging)
SELECT plant, CAST(SUM(CAST(inventory_value AS DECIMAL(38,2))) AS DOUBLE) AS inventory_value FROM aged GROUP BY 1
