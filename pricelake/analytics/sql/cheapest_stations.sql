-- uses: market_observations, station_dim
WITH offers AS (
    SELECT week, state, city, product, tax_id, arg_max(sale_price, observed_on) AS sale_price
    FROM market_observations
    GROUP BY ALL
)
SELECT
    week, state, city, product,
    row_number() OVER (market ORDER BY sale_price, tax_id) AS price_rank,
    tax_id, sale_price,
    count(*) OVER market AS n_offers,
    station_name, current_brand
FROM offers
JOIN (SELECT tax_id, station_name, current_brand FROM station_dim) USING (tax_id)
WINDOW market AS (PARTITION BY week, state, city, product)
QUALIFY price_rank <= 3
