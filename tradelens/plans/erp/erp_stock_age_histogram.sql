-- Stock positions per plant in twenty age bins of equal width.
WITH s AS (SELECT plant, stock_age_days - MIN(stock_age_days) OVER () AS above, MIN(stock_age_days) OVER () AS lo,
                  MAX(stock_age_days) OVER () - MIN(stock_age_days) OVER () AS span FROM {mart_inventory_optimization} o),
b AS (SELECT *, CAST(CASE WHEN span = 0 THEN 1 ELSE least(1 + above * 20 // span, 20) END AS INTEGER) AS bin FROM s)
SELECT bin, lo + (bin - 1) * span / 20.0 AS bin_start, lo + bin * span / 20.0 AS bin_end, plant, COUNT(*) AS row_count
FROM b GROUP BY bin, lo, span, plant
