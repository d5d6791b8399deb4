-- Declared key values occurring more than once.
SELECT 'branches' AS table_name, 'branch_id' AS key_column, CAST(branch_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM branches WHERE branch_id IS NOT NULL GROUP BY branch_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_column, CAST(product_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'ingredients' AS table_name, 'ingredient_id' AS key_column, CAST(ingredient_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM ingredients WHERE ingredient_id IS NOT NULL GROUP BY ingredient_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'pos_orders' AS table_name, 'order_id' AS key_column, CAST(order_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM pos_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, 'item_id' AS key_column, CAST(item_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM order_items WHERE item_id IS NOT NULL GROUP BY item_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'inventory' AS table_name, 'inventory_id' AS key_column, CAST(inventory_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM inventory WHERE inventory_id IS NOT NULL GROUP BY inventory_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'distributors' AS table_name, 'distributor_id' AS key_column, CAST(distributor_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM distributors WHERE distributor_id IS NOT NULL GROUP BY distributor_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'materials' AS table_name, 'material_id' AS key_column, CAST(material_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM materials WHERE material_id IS NOT NULL GROUP BY material_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'sales_orders' AS table_name, 'order_id' AS key_column, CAST(order_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM sales_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'sales_items' AS table_name, 'item_id' AS key_column, CAST(item_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM sales_items WHERE item_id IS NOT NULL GROUP BY item_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'inventory_movements' AS table_name, 'movement_id' AS key_column, CAST(movement_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM inventory_movements WHERE movement_id IS NOT NULL GROUP BY movement_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'ecommerce_orders' AS table_name, 'ecom_order_id' AS key_column, CAST(ecom_order_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM ecommerce_orders WHERE ecom_order_id IS NOT NULL GROUP BY ecom_order_id HAVING COUNT(*) > 1
