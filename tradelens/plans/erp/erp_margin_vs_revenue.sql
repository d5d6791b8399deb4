-- Revenue and mean margin per brand and category.
SELECT brand, category, SUM(gross_revenue) AS revenue, AVG(gross_margin_pct) AS margin
FROM {brand_margin_analysis} b GROUP BY brand, category
