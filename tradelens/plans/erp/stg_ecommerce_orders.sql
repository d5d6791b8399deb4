-- Current marketplace orders with money as doubles.
SELECT ecom_order_id, platform, order_date, product_sku, quantity, CAST(revenue AS DOUBLE) AS revenue,
       CAST(platform_fee AS DOUBLE) AS platform_fee, CAST(shipping_cost AS DOUBLE) AS shipping_cost,
       shipping_city, shipping_province, status
FROM (SELECT * FROM ecommerce_orders QUALIFY row_number() OVER (PARTITION BY ecom_order_id ORDER BY loaded_at DESC) = 1) c
