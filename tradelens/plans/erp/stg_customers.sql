-- Stand-in outlets from the shared customer, nation and region tables.
SELECT CAST(c.c_custkey AS VARCHAR) AS customer_id, c.c_name AS customer_name, c.c_mktsegment AS customer_type,
       CAST(NULL AS VARCHAR) AS city, n.n_name AS province, r.r_name AS region, CAST(NULL AS VARCHAR) AS channel,
       round(abs(c.c_acctbal), 2) AS credit_limit, TRUE AS is_active, CAST(NULL AS DATE) AS created_date
FROM customer c LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
