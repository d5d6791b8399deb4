-- Order lines once each with product name, category, cost and profit.
SELECT i.item_id, i.order_id, i.product_id, p.product_name, p.category, i.quantity, i.unit_price, i.subtotal,
       p.cost AS unit_cost, CAST(i.quantity * p.cost AS DECIMAL(21,2)) AS total_cost,
       CAST(i.subtotal - i.quantity * p.cost AS DECIMAL(22,2)) AS gross_profit
FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN products p ON i.product_id = p.product_id
