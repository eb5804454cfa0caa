-- uses: market_observations, product_dim
SELECT
    month, region, product,
    count(*) AS n_observations,
    min(sale_price) AS min_price,
    CAST(floor(quantile_cont(thousandths, 0.25)) / 1000 AS DECIMAL(10, 3)) AS p25_price,
    CAST(floor(quantile_cont(thousandths, 0.5)) / 1000 AS DECIMAL(10, 3)) AS median_price,
    CAST(floor(quantile_cont(thousandths, 0.75)) / 1000 AS DECIMAL(10, 3)) AS p75_price,
    max(sale_price) AS max_price,
    category,
    product_dim.unit
FROM market_observations
JOIN product_dim USING (product)
LEFT JOIN states USING (state)
GROUP BY ALL
