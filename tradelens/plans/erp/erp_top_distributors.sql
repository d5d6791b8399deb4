-- The fifteen distributors with the most revenue.
SELECT distributor_id, distributor_name, region, total_revenue, sales_rank_in_region
FROM {int_distributor_performance} p ORDER BY total_revenue DESC NULLS LAST, distributor_id NULLS LAST LIMIT 15
