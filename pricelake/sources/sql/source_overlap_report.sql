-- uses: stage_observations
WITH versions AS (
    SELECT tax_id, product, observed_on, source_file, max(sale_price) AS price
    FROM stage_observations
    WHERE length(tax_id) = 14 AND observed_on IS NOT NULL
    GROUP BY ALL
)
SELECT
    a.source_file AS file_a,
    b.source_file AS file_b,
    count(*) AS n_shared,
    count(*) FILTER (a.price IS DISTINCT FROM b.price) AS n_disagree,
    min(a.observed_on) AS first_shared_on,
    max(a.observed_on) AS last_shared_on
FROM versions AS a
JOIN versions AS b
    ON a.tax_id = b.tax_id AND a.product IS NOT DISTINCT FROM b.product AND a.observed_on = b.observed_on
    AND a.source_file < b.source_file
GROUP BY 1, 2
