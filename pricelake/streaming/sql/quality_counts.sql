-- uses: stage_observations
SELECT
    ingested_at::DATE AS ingested_on,
    state,
    count(*) AS n_rows,
    count(*) FILTER (length(tax_id) <> 14) AS n_bad_tax_id,
    count(*) FILTER (observed_on IS NULL) AS n_bad_date,
    count(*) FILTER (coalesce(sale_price, 0) <= 0) AS n_bad_price,
    count(*) FILTER (sale_price > 0 AND sale_price NOT BETWEEN 0.5 AND 25) AS n_implausible,
    count(*) FILTER (ingested_at::DATE - observed_on > 28) AS n_late
FROM stage_observations
GROUP BY 1, 2
