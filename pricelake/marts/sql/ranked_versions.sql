-- Staged rows, numbered from the winning version of each observation.
-- uses: stage_observations
SELECT
    *,
    row_number() OVER (
        PARTITION BY tax_id, product, observed_on
        ORDER BY
            ingested_at DESC, source_file DESC, sale_price DESC NULLS LAST, purchase_price DESC NULLS LAST,
            region_code DESC NULLS LAST, state DESC NULLS LAST, city DESC NULLS LAST,
            station_name DESC NULLS LAST, street DESC NULLS LAST, street_number DESC NULLS LAST,
            district DESC NULLS LAST, postcode DESC NULLS LAST, unit DESC NULLS LAST, brand DESC NULLS LAST
    ) AS version_rank
FROM stage_observations
