-- Quantity, revenue and distinct orders per product name and category.
SELECT p.product_name, p.category, CAST(SUM(i.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(i.subtotal) AS DECIMAL(38,2)) AS total_revenue, CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS order_count
FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON i.product_id = p.product_id
GROUP BY 1, 2 ORDER BY total_revenue DESC
