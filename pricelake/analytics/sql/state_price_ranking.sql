-- uses: market_observations, weekly_summary
WITH national AS (
    SELECT week, product, CAST(floor(median(thousandths)) / 1000 AS DECIMAL(10, 3)) AS national_median
    FROM market_observations
    GROUP BY week, product
), ranked AS (
    SELECT
        week, state, product, median_price, national_median,
        median_price - national_median AS price_gap,
        rank() OVER (PARTITION BY week, product ORDER BY median_price DESC) AS price_rank
    FROM weekly_summary
    JOIN national USING (week, product)
)
SELECT *, lag(price_rank) OVER (PARTITION BY state, product ORDER BY week) AS previous_rank FROM ranked
