-- uses: validated_observations
WITH placed AS (
    SELECT date_trunc('week', observed_on)::DATE AS week, state, city, tax_id
    FROM validated_observations
    WHERE state IS NOT NULL AND city IS NOT NULL
), careers AS (
    SELECT state, tax_id, min(week) AS first_week, max(week) AS last_week, list(DISTINCT week) AS weeks
    FROM placed
    GROUP BY state, tax_id
)
SELECT
    week,
    state,
    count(DISTINCT tax_id) AS n_stations,
    count(DISTINCT city) AS n_cities,
    count(DISTINCT tax_id) FILTER (week = first_week) AS n_new,
    count(DISTINCT tax_id) FILTER (list_contains(weeks, week - 7)) AS n_continuing,
    n_stations - n_new - n_continuing AS n_returning,
    count(DISTINCT tax_id) FILTER (week = last_week) AS n_last_seen
FROM placed
JOIN careers USING (state, tax_id)
GROUP BY week, state
