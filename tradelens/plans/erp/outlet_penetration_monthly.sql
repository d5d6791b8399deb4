-- Registered, ordering, new and lapsed outlets of each region and month.
WITH o AS (SELECT customer_id, region, date_trunc('month', order_date)::DATE AS month, net_value
           FROM (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1) c
           JOIN customers USING (customer_id) WHERE status IS NOT NULL AND status <> 'cancelled'),
f AS (SELECT customer_id, min(month) AS first FROM o GROUP BY 1),
c AS (SELECT region, customer_id, least(date_trunc('month', created_date)::DATE, first) AS since FROM customers LEFT JOIN f USING (customer_id)),
m AS (SELECT region, unnest(generate_series((SELECT min(month) FROM o), (SELECT max(month) FROM o), INTERVAL 1 MONTH))::DATE AS month
      FROM (SELECT DISTINCT region FROM customers) r),
a AS (SELECT DISTINCT region, customer_id, month FROM o),
n AS (SELECT m.region, m.month,
             (SELECT count(*) FROM c WHERE c.region IS NOT DISTINCT FROM m.region AND (since IS NULL OR since <= m.month)) AS registered_outlets,
             (SELECT count(*) FROM a WHERE a.region IS NOT DISTINCT FROM m.region AND a.month = m.month) AS ordering_outlets,
             (SELECT count(*) FROM c JOIN f USING (customer_id) WHERE c.region IS NOT DISTINCT FROM m.region AND first = m.month) AS new_outlets,
             (SELECT count(*) FROM a WHERE a.region IS NOT DISTINCT FROM m.region AND a.month = m.month - INTERVAL 1 MONTH
                AND NOT EXISTS (SELECT 1 FROM a b WHERE b.customer_id = a.customer_id AND b.month = m.month)) AS lapsed_outlets,
             (SELECT coalesce(sum(net_value), 0) FROM o WHERE o.region IS NOT DISTINCT FROM m.region AND o.month = m.month) AS revenue
      FROM m)
SELECT *, CASE WHEN registered_outlets > 0 THEN floor((20000 * ordering_outlets + registered_outlets) / (2.0 * registered_outlets)) / 100 END AS penetration_pct
FROM n
