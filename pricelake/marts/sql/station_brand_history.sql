-- uses: validated_observations
WITH daily AS (
    SELECT DISTINCT ON (tax_id, observed_on) tax_id, observed_on, brand
    FROM validated_observations
    WHERE brand <> ''
    ORDER BY tax_id, observed_on, ingested_at DESC, observation_id DESC
), islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY tax_id ORDER BY observed_on)
            - row_number() OVER (PARTITION BY tax_id, brand ORDER BY observed_on) AS island
    FROM daily
), periods AS (
    SELECT tax_id, brand, min(observed_on) AS valid_from, count(*) AS n_dates
    FROM islands
    GROUP BY tax_id, brand, island
)
SELECT
    tax_id,
    row_number() OVER story AS version_no,
    brand,
    valid_from,
    lead(valid_from) OVER story AS valid_to,
    n_dates
FROM periods
WINDOW story AS (PARTITION BY tax_id ORDER BY valid_from)
