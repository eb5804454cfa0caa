-- The valid observations as they stood at the last build.
-- uses: ranked_versions
SELECT *
FROM (
    SELECT *
    FROM ranked_versions
    WHERE ingested_at < TIMESTAMP '2025-07-14'
    QUALIFY version_rank = min(version_rank) OVER (PARTITION BY tax_id, product, observed_on)
)
WHERE length(tax_id) = 14 AND observed_on IS NOT NULL AND sale_price > 0
