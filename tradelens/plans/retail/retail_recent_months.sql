-- The six newest branch-months with their growth.
SELECT strftime(month, '%Y-%m') AS month_label, branch_name, monthly_revenue, mom_growth_pct
FROM {mart_revenue_summary} s ORDER BY month DESC, branch_name NULLS LAST LIMIT 6
