-- uses: market_observations
SELECT
    week, state, city, product,
    count(*) AS n_observations,
    count(DISTINCT tax_id) AS n_stations,
    min(sale_price) AS min_price,
    CAST(floor(median(thousandths)) / 1000 AS DECIMAL(10, 3)) AS median_price,
    max(sale_price) AS max_price
FROM market_observations
GROUP BY week, state, city, product
