-- Landed rows and distinct keys per source table.
SELECT 'branches' AS table_name, CAST(COUNT(*) AS BIGINT) AS landed_rows, CAST(COUNT(DISTINCT branch_id) AS BIGINT) AS current_rows FROM branches
UNION ALL
SELECT 'products' AS table_name, CAST(COUNT(*) AS BIGINT) AS landed_rows, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS current_rows FROM products
UNION ALL
SELECT 'ingredients' AS table_name, CAST(COUNT(*) AS BIGINT) AS landed_rows, CAST(COUNT(DISTINCT ingredient_id) AS BIGINT) AS current_rows FROM ingredients
UNION ALL
SELECT 'pos_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS landed_rows, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS current_rows FROM pos_orders
UNION ALL
SELECT 'order_items' AS table_name, CAST(COUNT(*) AS BIGINT) AS landed_rows, CAST(COUNT(DISTINCT item_id) AS BIGINT) AS current_rows FROM order_items
UNION ALL
SELECT 'inventory' AS table_name, CAST(COUNT(*) AS BIGINT) AS landed_rows, CAST(COUNT(DISTINCT inventory_id) AS BIGINT) AS current_rows FROM inventory
UNION ALL
SELECT 'distributors' AS table_name, CAST(COUNT(*) AS BIGINT) AS landed_rows, CAST(COUNT(DISTINCT distributor_id) AS BIGINT) AS current_rows FROM distributors
UNION ALL
SELECT 'materials' AS table_name, CAST(COUNT(*) AS BIGINT) AS landed_rows, CAST(COUNT(DISTINCT material_id) AS BIGINT) AS current_rows FROM materials
UNION ALL
SELECT 'sales_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS landed_rows, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS current_rows FROM sales_orders
UNION ALL
SELECT 'sales_items' AS table_name, CAST(COUNT(*) AS BIGINT) AS landed_rows, CAST(COUNT(DISTINCT item_id) AS BIGINT) AS current_rows FROM sales_items
UNION ALL
SELECT 'inventory_movements' AS table_name, CAST(COUNT(*) AS BIGINT) AS landed_rows, CAST(COUNT(DISTINCT movement_id) AS BIGINT) AS current_rows FROM inventory_movements
UNION ALL
SELECT 'ecommerce_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS landed_rows, CAST(COUNT(DISTINCT ecom_order_id) AS BIGINT) AS current_rows FROM ecommerce_orders
