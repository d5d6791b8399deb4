-- Orders strictly newer than the mark 2025-01-01 00:00, repeats included.
SELECT * FROM pos_orders WHERE order_date > TIMESTAMP '2025-01-01 00:00:00'
