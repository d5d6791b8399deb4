-- One goods-issue movement per current line of a delivered or invoiced order.
SELECT 'GI-' || l.item_id AS movement_id, l.material_id, o.plant, '601' AS movement_type,
       CAST(l.quantity AS DECIMAL(12,2)) AS quantity, o.order_date AS posting_date, CAST(NULL AS VARCHAR) AS batch,
       'SL01' AS storage_location
FROM (SELECT * FROM sales_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1) l JOIN (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) o ON l.order_id = o.order_id WHERE o.status IN ('delivered', 'invoiced')
