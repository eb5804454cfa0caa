-- uses: weekly_summary
WITH calendar AS (
    SELECT state, product, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week
    FROM weekly_summary
    WHERE product IS NOT NULL
    GROUP BY state, product
), filled AS (
    SELECT calendar.week, state, product, median_price, (calendar.week - known.week) // 7 AS weeks_stale
    FROM calendar
    ASOF JOIN weekly_summary AS known USING (state, product, week)
)
SELECT
    filled.*,
    year_ago.median_price AS year_ago_price,
    filled.median_price::DOUBLE / year_ago.median_price::DOUBLE AS year_ratio
FROM filled
LEFT JOIN filled AS year_ago
    ON year_ago.state = filled.state AND year_ago.product = filled.product AND year_ago.week = filled.week - 364
