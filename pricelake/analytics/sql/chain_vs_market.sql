-- uses: market_observations
WITH compared AS (
    SELECT
        own.tax_id, own.month, product, own.observed_on, own.sale_price,
        avg(rival.sale_price) AS rivals_mean, min(rival.sale_price) AS rivals_min, max(rival.sale_price) AS rivals_max
    FROM market_observations AS own
    JOIN market_observations AS rival USING (week, state, city, product)
    WHERE own.tax_id[:8] <> rival.tax_id[:8]
    GROUP BY ALL
)
SELECT
    tax_id[:8] AS company, month, product,
    count(*) AS n_observations,
    count(DISTINCT tax_id) AS n_stations,
    avg(sale_price::DOUBLE / rivals_mean) AS price_index,
    count(*) FILTER (sale_price < rivals_min) AS n_cheapest,
    count(*) FILTER (sale_price > rivals_max) AS n_dearest
FROM compared
WHERE tax_id[:8] IN (SELECT tax_id[:8] FROM market_observations GROUP BY 1 HAVING count(DISTINCT tax_id) >= 2)
GROUP BY 1, 2, 3
