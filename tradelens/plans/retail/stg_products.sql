-- The six product columns.
SELECT product_id, product_name, category, price, cost, is_active FROM products
