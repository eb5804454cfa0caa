-- uses: validated_observations
SELECT product, max(unit) AS unit, if(product = 'GNV', 'Gás veicular', 'Combustíveis líquidos') AS category
FROM validated_observations
GROUP BY product
