-- uses: market_observations
WITH RECURSIVE fitted AS (
    SELECT 0 AS step, tax_id, week, state, product, ln(sale_price) AS y, 0::DOUBLE AS effect
    FROM market_observations
    WHERE sale_price BETWEEN 0.5 AND 25
    UNION ALL
    SELECT step + 1, tax_id, week, state, product, y, avg(y - level) OVER (PARTITION BY tax_id)
    FROM (SELECT *, avg(y - effect) OVER (PARTITION BY week, state, product) AS level FROM fitted WHERE step < 10)
)
SELECT tax_id, count(*) AS n_observations, exp(any_value(effect)) AS price_factor
FROM fitted
WHERE step = 10
GROUP BY tax_id
