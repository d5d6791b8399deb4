-- Days of stock left and reorder flag per stock position.
WITH paid AS (SELECT DISTINCT order_id, branch_id FROM (SELECT DISTINCT * FROM pos_orders) o WHERE total_amount > 0),
recipe(product_id, ingredient_id, qty_required) AS (VALUES (1, 1, 0.25::DECIMAL(10,2)), (2, 1, 0.25::DECIMAL(10,2)),
  (3, 1, 0.25::DECIMAL(10,2)), (4, 1, 0.25::DECIMAL(10,2)), (5, 2, 0.25::DECIMAL(10,2)), (6, 2, 0.25::DECIMAL(10,2)),
  (7, 3, 0.10::DECIMAL(10,2))),
u AS (SELECT p.branch_id, r.ingredient_id, SUM(i.quantity * r.qty_required) AS usage
      FROM (SELECT DISTINCT * FROM order_items) i JOIN paid p ON i.order_id = p.order_id
      JOIN recipe r ON i.product_id = r.product_id GROUP BY 1, 2),
cur AS (SELECT * FROM inventory QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_updated DESC) = 1),
s AS (SELECT c.*, g.ingredient_name, g.unit_cost, b.branch_name, u.usage,
             COALESCE(u.usage, 1.5) AS num, CASE WHEN u.usage IS NULL THEN 1 ELSE 180 END AS den
      FROM cur c LEFT JOIN ingredients g ON c.ingredient_id = g.ingredient_id
      LEFT JOIN branches b ON c.branch_id = b.branch_id
      LEFT JOIN u ON c.branch_id = u.branch_id AND c.ingredient_id = u.ingredient_id),
forecast AS (
SELECT inventory_id, branch_name, ingredient_name, quantity AS current_stock, unit, unit_cost,
       CAST(quantity * unit_cost AS DECIMAL(21,4)) AS stock_value, CAST(num AS DOUBLE) / den AS est_daily_usage,
       CAST(epoch_us(TIMESTAMP '2025-06-11 00:00:00') - epoch_us(last_updated) AS DOUBLE) / 86400000000.0 AS days_since_update,
       (CASE WHEN (num) IS NULL OR (num) = 0 OR (quantity * den) IS NULL THEN NULL ELSE (CASE WHEN (quantity * den < 0) <> (num < 0) THEN -1 ELSE 1 END) * ((abs(CAST((quantity * den) * 100 AS HUGEINT)) * 20 + abs(CAST((num) * 100 AS HUGEINT))) // (2 * abs(CAST((num) * 100 AS HUGEINT)))) / 10.0 END) AS days_of_stock_remaining,
       COALESCE(CASE WHEN num = 0 THEN FALSE ELSE quantity * den <= 3 * num END, FALSE) AS reorder_flag
FROM s)
SELECT * FROM forecast
