-- uses: market_observations
WITH weeks AS (
    SELECT state, city, product, week, max(sale_price) <= 1.01 * min(sale_price) AS is_uniform
    FROM market_observations
    GROUP BY state, city, product, week
    HAVING count(DISTINCT tax_id) >= 3
), numbered AS (
    SELECT *, sum((NOT is_uniform)::INT) OVER (PARTITION BY state, city, product ORDER BY week) AS breaks FROM weeks
)
SELECT
    state, city, product,
    min(week) AS first_week,
    max(week) AS last_week,
    count(DISTINCT week) AS n_weeks,
    count(DISTINCT tax_id) AS n_stations,
    min(sale_price) AS min_price,
    max(sale_price) AS max_price
FROM numbered
JOIN market_observations USING (state, city, product, week)
WHERE is_uniform
GROUP BY state, city, product, breaks
HAVING n_weeks >= 4
