-- uses: market_observations
WITH offers AS (
    SELECT
        week, state, product, tax_id,
        arg_max(sale_price, observed_on)::DOUBLE AS price,
        dense_rank() OVER (PARTITION BY state, product ORDER BY week) AS week_no
    FROM market_observations
    GROUP BY week, state, product, tax_id
), links AS (
    SELECT
        new.week, new.state, new.product,
        count(old.price) AS n_matched,
        coalesce(geomean(new.price / old.price), 1) AS link_ratio
    FROM offers AS new
    LEFT JOIN offers AS old
        ON (old.state, old.product, old.tax_id, old.week_no) = (new.state, new.product, new.tax_id, new.week_no - 1)
    GROUP BY ALL
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY state, product ORDER BY week) AS price_index FROM links
