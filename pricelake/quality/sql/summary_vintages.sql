-- uses: ranked_versions
WITH daily_winners AS (
    SELECT *, ingested_at::DATE AS since, date_trunc('week', observed_on)::DATE AS week
    FROM ranked_versions
    QUALIFY version_rank = min(version_rank) OVER (PARTITION BY tax_id, product, observed_on, since)
), spans AS (
    SELECT *, lag(since) OVER (PARTITION BY tax_id, product, observed_on ORDER BY version_rank) AS until
    FROM daily_winners
    QUALIFY length(tax_id) = 14 AND sale_price > 0 AND city IS NOT NULL
), days AS (
    SELECT DISTINCT week, state, product, unnest([since, until]) AS loaded_on FROM spans
), figures AS (
    SELECT
        days.*,
        count(sale_price) AS n_observations,
        CAST(floor(median(CAST(sale_price * 1000 AS BIGINT))) / 1000 AS DECIMAL(10, 3)) AS median_price
    FROM (FROM days WHERE COLUMNS(*) IS NOT NULL) AS days
    LEFT JOIN spans ON days.week = spans.week AND days.state = spans.state AND days.product = spans.product
        AND loaded_on >= since AND loaded_on < coalesce(until, 'infinity')
    GROUP BY ALL
)
SELECT *, median_price - lag(median_price) OVER (PARTITION BY week, state, product ORDER BY loaded_on) AS revision
FROM figures
