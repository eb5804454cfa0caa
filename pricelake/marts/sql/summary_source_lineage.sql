-- uses: validated_observations
SELECT
    week,
    state,
    product,
    source_file,
    CASE
        WHEN 'sample:' || source_file IN (SELECT entry_key FROM ingest_ledger) THEN 'sample'
        WHEN 'real:' || source_file IN (SELECT entry_key FROM ingest_ledger) THEN 'real'
        ELSE 'unrecorded'
    END AS file_mode,
    count(*) AS n_observations,
    count(*) / sum(count(*)) OVER (PARTITION BY week, state, product) AS share,
    min(sale_price) AS min_price,
    max(sale_price) AS max_price
FROM (SELECT *, date_trunc('week', observed_on)::DATE AS week FROM validated_observations)
WHERE state IS NOT NULL AND city IS NOT NULL
GROUP BY week, state, product, source_file
