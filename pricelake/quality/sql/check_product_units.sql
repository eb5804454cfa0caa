-- uses: validated_observations
SELECT
    product,
    count(*) AS n_units,
    min(unit) AS min_unit,
    max(unit) AS max_unit,
    count(unit) < count(*) AS has_null_unit
FROM (SELECT DISTINCT product, unit FROM validated_observations WHERE product IS NOT NULL)
GROUP BY product
HAVING count(*) > 1
