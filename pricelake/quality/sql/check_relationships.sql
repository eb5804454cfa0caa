-- uses: price_fact, earlier_observations
WITH fact_keys AS (
    UNPIVOT (SELECT tax_id, product, locality_id FROM price_fact) ON COLUMNS(*) INTO NAME link VALUE missing_key
), dimension_keys AS (
    UNPIVOT (SELECT tax_id, product, md5(state || '-' || city) AS locality_id FROM earlier_observations)
    ON COLUMNS(*) INTO NAME link VALUE missing_key
)
SELECT link, missing_key, count(*) AS n_facts
FROM fact_keys
ANTI JOIN dimension_keys USING (link, missing_key)
GROUP BY link, missing_key
