-- Foreign-key values without a parent row.
SELECT 'pos_orders' AS child_table, 'branch_id' AS child_column, CAST(branch_id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS child_rows FROM pos_orders WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL) GROUP BY branch_id
UNION ALL
SELECT 'inventory' AS child_table, 'branch_id' AS child_column, CAST(branch_id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS child_rows FROM inventory WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL) GROUP BY branch_id
UNION ALL
SELECT 'order_items' AS child_table, 'order_id' AS child_column, CAST(order_id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS child_rows FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM pos_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'order_items' AS child_table, 'product_id' AS child_column, CAST(product_id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS child_rows FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'inventory' AS child_table, 'ingredient_id' AS child_column, CAST(ingredient_id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS child_rows FROM inventory WHERE ingredient_id IS NOT NULL AND ingredient_id NOT IN (SELECT ingredient_id FROM ingredients WHERE ingredient_id IS NOT NULL) GROUP BY ingredient_id
UNION ALL
SELECT 'sales_orders' AS child_table, 'distributor_id' AS child_column, CAST(distributor_id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS child_rows FROM sales_orders WHERE distributor_id IS NOT NULL AND distributor_id NOT IN (SELECT distributor_id FROM distributors WHERE distributor_id IS NOT NULL) GROUP BY distributor_id
UNION ALL
SELECT 'sales_items' AS child_table, 'order_id' AS child_column, CAST(order_id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS child_rows FROM sales_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'sales_items' AS child_table, 'material_id' AS child_column, CAST(material_id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS child_rows FROM sales_items WHERE material_id IS NOT NULL AND material_id NOT IN (SELECT material_id FROM materials WHERE material_id IS NOT NULL) GROUP BY material_id
UNION ALL
SELECT 'inventory_movements' AS child_table, 'material_id' AS child_column, CAST(material_id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS child_rows FROM inventory_movements WHERE material_id IS NOT NULL AND material_id NOT IN (SELECT material_id FROM materials WHERE material_id IS NOT NULL) GROUP BY material_id
UNION ALL
SELECT 'ecommerce_orders' AS child_table, 'product_sku' AS child_column, CAST(product_sku AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS child_rows FROM ecommerce_orders WHERE product_sku IS NOT NULL AND product_sku NOT IN (SELECT material_id FROM materials WHERE material_id IS NOT NULL) GROUP BY product_sku
