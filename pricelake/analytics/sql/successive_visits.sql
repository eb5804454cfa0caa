-- Observations that name a product, each with the station's previous one.
-- uses: validated_observations
SELECT *, lag(observed_on) OVER timeline AS previous_on, lag(sale_price) OVER timeline AS previous_price
FROM validated_observations
WHERE product IS NOT NULL
WINDOW timeline AS (PARTITION BY tax_id, product ORDER BY observed_on)
