-- uses: market_observations
SELECT
    tax_id, product, observed_on, week, state, city, sale_price,
    CAST(floor(median(thousandths) OVER market) / 1000 AS DECIMAL(10, 3)) AS city_median,
    sale_price - city_median AS price_gap,
    count(*) OVER market AS n_market,
    rank() OVER (market ORDER BY sale_price) - 1 AS n_cheaper
FROM market_observations
WINDOW market AS (PARTITION BY week, state, city, product)
