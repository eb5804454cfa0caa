-- uses: stage_observations
SELECT
    source_file,
    count(*) AS n_new,
    min(lag_days) AS min_lag_days,
    median(lag_days) AS median_lag_days,
    max(lag_days) AS max_lag_days
FROM (
    SELECT source_file, ingested_at::DATE - observed_on AS lag_days
    FROM stage_observations
    WHERE length(tax_id) = 14 AND observed_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tax_id, product, observed_on ORDER BY ingested_at, source_file) = 1
)
GROUP BY source_file
