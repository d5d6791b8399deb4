-- Names of branches with orders, and of branches with stock.
SELECT 'sales_branch' AS list, b.branch_name AS value
FROM branches b WHERE b.branch_name IS NOT NULL AND b.branch_id IN (SELECT branch_id FROM pos_orders)
UNION
SELECT 'stock_branch', branch_name FROM {mart_inventory_forecast} f WHERE branch_name IS NOT NULL
