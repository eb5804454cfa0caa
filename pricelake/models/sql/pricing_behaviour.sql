-- The two features on which stations are segmented.
-- uses: market_observations, weekly_summary
SELECT tax_id, median(relative_price) AS price_level, avg(changed::INT) AS change_rate
FROM (
    SELECT
        tax_id,
        sale_price::DOUBLE / median_price::DOUBLE AS relative_price,
        sale_price <> lag(sale_price) OVER (PARTITION BY tax_id, product ORDER BY observed_on) AS changed
    FROM market_observations
    JOIN weekly_summary USING (week, state, product)
)
GROUP BY tax_id
HAVING count(changed) >= 10
