-- uses: validated_observations
SELECT DISTINCT ON (tax_id)
    tax_id, station_name, street, street_number, district, postcode, city, state,
    brand AS current_brand,
    observed_on AS last_observed_on
FROM validated_observations
ORDER BY tax_id, observed_on DESC, ingested_at DESC, observation_id DESC
