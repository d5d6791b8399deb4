-- Distributor performance by region and rank.
SELECT * FROM {int_distributor_performance} p ORDER BY region NULLS LAST, sales_rank_in_region, distributor_id NULLS LAST
