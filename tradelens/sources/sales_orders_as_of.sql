-- Sales orders as they stood at 2024-12-31 23:59:59.999999.
SELECT * FROM sales_orders WHERE loaded_at <= TIMESTAMP '2024-12-31 23:59:59.999999'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
