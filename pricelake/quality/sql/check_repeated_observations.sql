-- uses: stage_observations
SELECT
    tax_id, product, observed_on,
    count(*) AS n_rows,
    count(DISTINCT source_file) AS n_files,
    count(DISTINCT sale_price) AS n_prices,
    min(sale_price) AS min_price,
    max(sale_price) AS max_price
FROM stage_observations
GROUP BY tax_id, product, observed_on
HAVING count(*) > 1
