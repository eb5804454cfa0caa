-- uses: successive_visits
WITH labelled AS (
    SELECT
        *,
        max(if(sale_price = previous_price, NULL, observed_on)) OVER (PARTITION BY tax_id, product ORDER BY observed_on)
            AS started_on
    FROM successive_visits
)
SELECT
    tax_id, product, started_on,
    max(observed_on) AS last_seen_on,
    sale_price,
    count(*) AS n_observations,
    max(sale_price - previous_price) FILTER (observed_on = started_on) AS price_step,
    lead(started_on) OVER (PARTITION BY tax_id, product ORDER BY started_on) - started_on AS days_held
FROM labelled
GROUP BY tax_id, product, started_on, sale_price
