-- Credit limit against revenue of each known distributor.
SELECT distributor_id, distributor_name, region, credit_limit, total_revenue, credit_utilization_pct
FROM {distributor_scorecard} s
