-- Validated observations that have a place and a product, with their week and month.
-- uses: validated_observations
SELECT
    *,
    CAST(date_trunc('week', observed_on) AS DATE) AS week,
    CAST(date_trunc('month', observed_on) AS DATE) AS month,
    CAST(sale_price * 1000 AS BIGINT) AS thousandths
FROM validated_observations
WHERE state IS NOT NULL AND city IS NOT NULL AND product IS NOT NULL
