-- Channel revenue per month, oldest first.
SELECT strftime(sales_month, '%b %Y') AS month_label, sales_month, distribution_channel, monthly_revenue, order_count
FROM {channel_sales_mix} m ORDER BY sales_month, distribution_channel NULLS LAST
