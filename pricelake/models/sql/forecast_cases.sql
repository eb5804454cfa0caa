-- The weeks to forecast, with their median and the one before it.
-- uses: weekly_summary
SELECT
    week, state, product,
    median_price AS actual_price,
    lag(median_price) OVER (PARTITION BY state, product ORDER BY week) AS baseline_price
FROM weekly_summary
WHERE product IS NOT NULL
QUALIFY week >= DATE '2025-01-06' AND baseline_price IS NOT NULL
