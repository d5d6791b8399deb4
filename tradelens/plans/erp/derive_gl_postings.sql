-- A debit and a credit posting per current sales order.
SELECT order_id || '-D' AS posting_id, order_id AS document_number, order_date AS posting_date, '1200' AS gl_account,
       'Accounts Receivable' AS gl_account_name, CAST(net_value AS DECIMAL(15,2)) AS amount, 'IDR' AS currency,
       'CC_SALES' AS cost_center, 'PR_BEAUTY' AS profit_center, 'debit' AS posting_type FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) a
UNION ALL
SELECT order_id || '-C', order_id, order_date, '4000', 'Sales Revenue', CAST(net_value AS DECIMAL(15,2)), 'IDR',
       'CC_SALES', 'PR_BEAUTY', 'credit' FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) b
