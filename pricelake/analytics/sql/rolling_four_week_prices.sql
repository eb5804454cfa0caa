-- uses: market_observations
SELECT
    target.week, state, product,
    count(*) AS n_observations,
    count(DISTINCT pool.week) AS n_weeks,
    CAST(floor(quantile_cont(thousandths, 0.25)) / 1000 AS DECIMAL(10, 3)) AS p25_price,
    CAST(floor(quantile_cont(thousandths, 0.5)) / 1000 AS DECIMAL(10, 3)) AS median_price,
    CAST(floor(quantile_cont(thousandths, 0.75)) / 1000 AS DECIMAL(10, 3)) AS p75_price
FROM (SELECT DISTINCT week, state, product FROM market_observations) AS target
JOIN market_observations AS pool USING (state, product)
WHERE observed_on BETWEEN target.week - 21 AND target.week + 6
GROUP BY target.week, state, product
