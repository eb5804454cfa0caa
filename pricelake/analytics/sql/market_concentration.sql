-- uses: market_observations
WITH shares AS (
    SELECT
        month, state, city, product,
        count(DISTINCT tax_id) AS owned,
        owned / sum(owned) OVER (PARTITION BY month, state, city, product) AS share
    FROM market_observations
    GROUP BY month, state, city, product, tax_id[:8]
), prices AS (
    SELECT month, state, city, product, quantile_cont(thousandths, [0.25, 0.5, 0.75]) AS quartiles
    FROM market_observations
    GROUP BY ALL
)
SELECT
    month, state, city, product,
    sum(owned)::BIGINT AS n_stations,
    count(*) AS n_companies,
    sum(share * share) AS hhi,
    max(share) AS largest_share,
    CAST(floor(quartiles[2]) / 1000 AS DECIMAL(10, 3)) AS median_price,
    (floor(quartiles[3]) - floor(quartiles[1])) / floor(quartiles[2]) AS relative_spread
FROM shares
JOIN prices USING (month, state, city, product)
GROUP BY month, state, city, product, quartiles
