-- uses: validated_observations
SELECT product, count(*) AS n_rows, min(observed_on) AS first_observed_on, max(observed_on) AS last_observed_on
FROM validated_observations
WHERE product NOT IN ('GASOLINA', 'GASOLINA ADITIVADA', 'ETANOL', 'DIESEL', 'DIESEL S10', 'GNV')
GROUP BY product
