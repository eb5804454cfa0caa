-- uses: market_observations, weekly_summary, station_brand_history
WITH switches AS (
    SELECT new.tax_id, new.valid_from AS switched_on, old.brand AS old_brand, new.brand AS new_brand
    FROM station_brand_history AS new
    JOIN station_brand_history AS old ON old.tax_id = new.tax_id AND old.version_no = new.version_no - 1
), relative AS (
    SELECT tax_id, product, observed_on, sale_price::DOUBLE / median_price::DOUBLE AS price
    FROM market_observations
    JOIN weekly_summary USING (week, state, product)
)
SELECT
    tax_id, switched_on, product, old_brand, new_brand,
    count(*) FILTER (observed_on < switched_on) AS n_before,
    count(*) FILTER (observed_on >= switched_on) AS n_after,
    avg(price) FILTER (observed_on < switched_on) AS level_before,
    avg(price) FILTER (observed_on >= switched_on) AS level_after,
    level_after / level_before AS effect_ratio
FROM switches
JOIN relative USING (tax_id)
WHERE observed_on - switched_on BETWEEN -56 AND 55
GROUP BY tax_id, switched_on, product, old_brand, new_brand
HAVING n_before > 0 AND n_after > 0
