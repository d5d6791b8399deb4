-- Channel sales, newest month first.
SELECT * FROM {int_channel_sales} c ORDER BY sales_month DESC, channel NULLS LAST
