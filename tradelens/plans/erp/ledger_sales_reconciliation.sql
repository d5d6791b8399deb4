-- Orders whose booked revenue is missing, unexpected or different.
WITH o AS (SELECT order_id, net_value FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) c
           WHERE status IS NOT NULL AND status <> 'cancelled'),
g AS (SELECT document_number AS doc, SUM(CASE lower(trim(posting_type)) WHEN 'credit' THEN amount ELSE -amount END) AS booked
      FROM (SELECT * FROM gl_postings QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY loaded_at DESC) = 1) c
      WHERE gl_account = '4000' AND lower(trim(posting_type)) IN ('debit', 'credit') GROUP BY 1)
SELECT order_id, net_value AS order_value, NULL AS booked_amount, -net_value AS difference, 'unbooked' AS issue
FROM o WHERE NOT EXISTS (SELECT 1 FROM g WHERE doc = order_id)
UNION ALL
SELECT doc, NULL, booked, booked, 'unexpected' FROM g WHERE NOT EXISTS (SELECT 1 FROM o WHERE doc = order_id)
UNION ALL
SELECT order_id, net_value, booked, booked - net_value, 'different' FROM o JOIN g ON doc = order_id WHERE booked <> net_value
