-- uses: market_observations
SELECT
    CASE grouping(region, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'country' END
        AS geo_level,
    month, product, region, state, city,
    count(*) AS n_observations,
    count(DISTINCT tax_id) AS n_stations,
    min(sale_price) AS min_price,
    CAST(floor(median(thousandths)) / 1000 AS DECIMAL(10, 3)) AS median_price,
    max(sale_price) AS max_price
FROM (SELECT * FROM market_observations LEFT JOIN states USING (state))
GROUP BY month, product, ROLLUP (region, state, city)
