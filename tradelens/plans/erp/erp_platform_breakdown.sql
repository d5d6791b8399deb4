-- Revenue, orders and fees per marketplace, returns included.
SELECT platform, CAST(SUM(revenue) AS DOUBLE) AS total_revenue, CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(SUM(platform_fee) AS DOUBLE) AS total_fee
FROM (SELECT * FROM ecommerce_orders QUALIFY row_number() OVER (PARTITION BY ecom_order_id ORDER BY loaded_at DESC) = 1) c GROUP BY 1
