-- uses: market_observations
WITH offers AS (
    SELECT state, city, upper(district) AS district, product, week, tax_id, arg_max(sale_price, observed_on) AS price
    FROM market_observations
    WHERE district <> ''
    GROUP BY ALL
)
SELECT
    state, city, district,
    a.tax_id AS tax_id_a,
    b.tax_id AS tax_id_b,
    count(*) AS n_shared,
    count(*) FILTER (a.price = b.price) AS n_equal,
    n_equal / n_shared AS match_share
FROM offers AS a
JOIN offers AS b USING (state, city, district, product, week)
WHERE a.tax_id[:8] < b.tax_id[:8]
GROUP BY state, city, district, a.tax_id, b.tax_id
HAVING n_shared >= 20 AND 5 * n_equal >= 4 * n_shared
