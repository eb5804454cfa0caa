-- uses: price_outliers
WITH high AS (
    SELECT state, tax_id, count(*) AS n_high, count(DISTINCT week) AS n_high_weeks, max(observed_on) AS last_high_on
    FROM price_outliers
    WHERE side = 'high'
    GROUP BY state, tax_id
)
SELECT
    state,
    tax_id,
    row_number() OVER (PARTITION BY state ORDER BY n_high_weeks DESC, n_high DESC, tax_id) AS priority,
    n_observations, n_high, n_high_weeks,
    n_high / n_observations AS high_share,
    last_high_on
FROM high
JOIN (SELECT state, tax_id, count(*) AS n_observations FROM market_observations GROUP BY ALL) USING (state, tax_id)
QUALIFY priority <= 10
