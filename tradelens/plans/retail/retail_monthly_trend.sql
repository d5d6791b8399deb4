-- Revenue and orders per month and branch name, oldest first.
SELECT strftime(month, '%B %Y') AS month_label, month, branch_name, monthly_revenue, monthly_orders
FROM {mart_revenue_summary} s ORDER BY month, branch_name NULLS LAST
