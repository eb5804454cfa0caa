-- uses: validated_observations
SELECT
    state,
    city,
    n_observations,
    count(*) OVER variants AS n_variants,
    first(city) OVER (variants ORDER BY n_observations DESC, city DESC) AS preferred_city
FROM (SELECT state, city, count(*) AS n_observations FROM validated_observations GROUP BY ALL)
WHERE state IS NOT NULL AND city IS NOT NULL
WINDOW variants AS (PARTITION BY state, strip_accents(city))
QUALIFY n_variants > 1
