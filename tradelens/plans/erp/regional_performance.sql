-- Stand-in sales per customer region and province.
WITH o AS (SELECT o_custkey, CAST(round(o_totalprice, 2) AS DECIMAL(18,2)) AS net FROM orders WHERE o_orderkey % 50 <> 0),
c AS (SELECT c.c_custkey, n.n_name, r.r_name FROM customer c LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
      LEFT JOIN region r ON n.n_regionkey = r.r_regionkey)
SELECT c.r_name AS region, c.n_name AS province, CAST(SUM(o.net) AS DOUBLE) AS total_revenue, CAST(COUNT(*) AS BIGINT) AS order_count
FROM o JOIN c ON o.o_custkey = c.c_custkey GROUP BY 1, 2 ORDER BY total_revenue DESC
