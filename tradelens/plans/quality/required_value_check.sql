-- NULL counts of every required column.
SELECT 'branches' AS table_name, 'branch_id' AS column_name, CAST(COUNT(*) FILTER (WHERE branch_id IS NULL) AS BIGINT) AS null_rows FROM branches
UNION ALL
SELECT 'branches' AS table_name, 'branch_name' AS column_name, CAST(COUNT(*) FILTER (WHERE branch_name IS NULL) AS BIGINT) AS null_rows FROM branches
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, CAST(COUNT(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS null_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, CAST(COUNT(*) FILTER (WHERE category IS NULL) AS BIGINT) AS null_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'price' AS column_name, CAST(COUNT(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_rows FROM products
UNION ALL
SELECT 'ingredients' AS table_name, 'ingredient_id' AS column_name, CAST(COUNT(*) FILTER (WHERE ingredient_id IS NULL) AS BIGINT) AS null_rows FROM ingredients
UNION ALL
SELECT 'ingredients' AS table_name, 'ingredient_name' AS column_name, CAST(COUNT(*) FILTER (WHERE ingredient_name IS NULL) AS BIGINT) AS null_rows FROM ingredients
UNION ALL
SELECT 'ingredients' AS table_name, 'unit' AS column_name, CAST(COUNT(*) FILTER (WHERE unit IS NULL) AS BIGINT) AS null_rows FROM ingredients
UNION ALL
SELECT 'pos_orders' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows FROM pos_orders
UNION ALL
SELECT 'pos_orders' AS table_name, 'order_date' AS column_name, CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_rows FROM pos_orders
UNION ALL
SELECT 'pos_orders' AS table_name, 'payment_type' AS column_name, CAST(COUNT(*) FILTER (WHERE payment_type IS NULL) AS BIGINT) AS null_rows FROM pos_orders
UNION ALL
SELECT 'pos_orders' AS table_name, 'total_amount' AS column_name, CAST(COUNT(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS null_rows FROM pos_orders
UNION ALL
SELECT 'order_items' AS table_name, 'item_id' AS column_name, CAST(COUNT(*) FILTER (WHERE item_id IS NULL) AS BIGINT) AS null_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'quantity' AS column_name, CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'unit_price' AS column_name, CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'subtotal' AS column_name, CAST(COUNT(*) FILTER (WHERE subtotal IS NULL) AS BIGINT) AS null_rows FROM order_items
UNION ALL
SELECT 'inventory' AS table_name, 'inventory_id' AS column_name, CAST(COUNT(*) FILTER (WHERE inventory_id IS NULL) AS BIGINT) AS null_rows FROM inventory
UNION ALL
SELECT 'inventory' AS table_name, 'quantity' AS column_name, CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_rows FROM inventory
UNION ALL
SELECT 'inventory' AS table_name, 'unit' AS column_name, CAST(COUNT(*) FILTER (WHERE unit IS NULL) AS BIGINT) AS null_rows FROM inventory
UNION ALL
SELECT 'distributors' AS table_name, 'distributor_id' AS column_name, CAST(COUNT(*) FILTER (WHERE distributor_id IS NULL) AS BIGINT) AS null_rows FROM distributors
UNION ALL
SELECT 'distributors' AS table_name, 'distributor_name' AS column_name, CAST(COUNT(*) FILTER (WHERE distributor_name IS NULL) AS BIGINT) AS null_rows FROM distributors
UNION ALL
SELECT 'materials' AS table_name, 'material_id' AS column_name, CAST(COUNT(*) FILTER (WHERE material_id IS NULL) AS BIGINT) AS null_rows FROM materials
UNION ALL
SELECT 'materials' AS table_name, 'material_name' AS column_name, CAST(COUNT(*) FILTER (WHERE material_name IS NULL) AS BIGINT) AS null_rows FROM materials
UNION ALL
SELECT 'materials' AS table_name, 'brand' AS column_name, CAST(COUNT(*) FILTER (WHERE brand IS NULL) AS BIGINT) AS null_rows FROM materials
UNION ALL
SELECT 'materials' AS table_name, 'category' AS column_name, CAST(COUNT(*) FILTER (WHERE category IS NULL) AS BIGINT) AS null_rows FROM materials
UNION ALL
SELECT 'materials' AS table_name, 'unit_price' AS column_name, CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_rows FROM materials
UNION ALL
SELECT 'materials' AS table_name, 'cost_price' AS column_name, CAST(COUNT(*) FILTER (WHERE cost_price IS NULL) AS BIGINT) AS null_rows FROM materials
UNION ALL
SELECT 'sales_orders' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'order_date' AS column_name, CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'sales_org' AS column_name, CAST(COUNT(*) FILTER (WHERE sales_org IS NULL) AS BIGINT) AS null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'net_value' AS column_name, CAST(COUNT(*) FILTER (WHERE net_value IS NULL) AS BIGINT) AS null_rows FROM sales_orders
UNION ALL
SELECT 'sales_items' AS table_name, 'item_id' AS column_name, CAST(COUNT(*) FILTER (WHERE item_id IS NULL) AS BIGINT) AS null_rows FROM sales_items
UNION ALL
SELECT 'sales_items' AS table_name, 'quantity' AS column_name, CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_rows FROM sales_items
UNION ALL
SELECT 'sales_items' AS table_name, 'unit_price' AS column_name, CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_rows FROM sales_items
UNION ALL
SELECT 'sales_items' AS table_name, 'net_value' AS column_name, CAST(COUNT(*) FILTER (WHERE net_value IS NULL) AS BIGINT) AS null_rows FROM sales_items
UNION ALL
SELECT 'inventory_movements' AS table_name, 'movement_id' AS column_name, CAST(COUNT(*) FILTER (WHERE movement_id IS NULL) AS BIGINT) AS null_rows FROM inventory_movements
UNION ALL
SELECT 'inventory_movements' AS table_name, 'plant' AS column_name, CAST(COUNT(*) FILTER (WHERE plant IS NULL) AS BIGINT) AS null_rows FROM inventory_movements
UNION ALL
SELECT 'inventory_movements' AS table_name, 'movement_type' AS column_name, CAST(COUNT(*) FILTER (WHERE movement_type IS NULL) AS BIGINT) AS null_rows FROM inventory_movements
UNION ALL
SELECT 'inventory_movements' AS table_name, 'quantity' AS column_name, CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_rows FROM inventory_movements
UNION ALL
SELECT 'inventory_movements' AS table_name, 'posting_date' AS column_name, CAST(COUNT(*) FILTER (WHERE posting_date IS NULL) AS BIGINT) AS null_rows FROM inventory_movements
UNION ALL
SELECT 'ecommerce_orders' AS table_name, 'ecom_order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE ecom_order_id IS NULL) AS BIGINT) AS null_rows FROM ecommerce_orders
UNION ALL
SELECT 'ecommerce_orders' AS table_name, 'platform' AS column_name, CAST(COUNT(*) FILTER (WHERE platform IS NULL) AS BIGINT) AS null_rows FROM ecommerce_orders
UNION ALL
SELECT 'ecommerce_orders' AS table_name, 'order_date' AS column_name, CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_rows FROM ecommerce_orders
UNION ALL
SELECT 'ecommerce_orders' AS table_name, 'quantity' AS column_name, CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_rows FROM ecommerce_orders
UNION ALL
SELECT 'ecommerce_orders' AS table_name, 'revenue' AS column_name, CAST(COUNT(*) FILTER (WHERE revenue IS NULL) AS BIGINT) AS null_rows FROM ecommerce_orders
