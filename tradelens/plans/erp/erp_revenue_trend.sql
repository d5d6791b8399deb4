-- Total and e-commerce revenue per month, oldest first.
SELECT strftime(sales_month, '%b %Y') AS month_label, sales_month, total_revenue, ecommerce_revenue
FROM {mart_executive_summary} s ORDER BY sales_month
