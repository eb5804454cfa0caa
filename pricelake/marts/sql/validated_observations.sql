-- The winning version of each observation, where it is valid.
-- uses: ranked_versions
SELECT
    md5(concat_ws('-', tax_id, coalesce(product, '_dbt_utils_surrogate_key_null_'), observed_on)) AS observation_id,
    * EXCLUDE (version_rank),
    coalesce(purchase_price > 0, false) AS has_margin,
    coalesce(purchase_price > sale_price, false) AS is_negative_margin
FROM ranked_versions
WHERE version_rank = 1 AND length(tax_id) = 14 AND observed_on IS NOT NULL AND sale_price > 0
