-- uses: validated_observations
SELECT
    observation_id,
    tax_id,
    product,
    md5(state || '-' || city) AS locality_id,
    observed_on,
    brand,
    sale_price,
    purchase_price,
    if(has_margin, sale_price - purchase_price, NULL) AS gross_margin,
    round(gross_margin::DOUBLE / purchase_price::DOUBLE * 10000) / 10000 + 0.0 AS margin_ratio,
    is_negative_margin,
    source_file,
    ingested_at
FROM validated_observations
