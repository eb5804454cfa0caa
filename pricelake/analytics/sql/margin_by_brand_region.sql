-- uses: price_fact, locality_dim
SELECT
    region, brand, product,
    count(*) AS n_observations,
    count(gross_margin) AS n_with_margin,
    count(*) FILTER (is_negative_margin) AS n_negative,
    median(gross_margin::DOUBLE) AS median_margin,
    median(margin_ratio) AS median_margin_ratio
FROM price_fact
LEFT JOIN locality_dim USING (locality_id)
GROUP BY region, brand, product
