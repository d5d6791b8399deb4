-- The five best and the five worst distributors by revenue.
WITH p AS (SELECT distributor_id, distributor_name, total_revenue FROM {int_distributor_performance} d WHERE distributor_id IS NOT NULL),
placed AS (SELECT 'top' AS position, row_number() OVER (ORDER BY total_revenue DESC, distributor_id) AS place, * FROM p
           UNION ALL SELECT 'bottom', row_number() OVER (ORDER BY total_revenue, distributor_id), * FROM p)
SELECT * FROM placed WHERE place <= 5
