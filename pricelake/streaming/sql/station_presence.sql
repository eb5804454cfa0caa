-- uses: stage_observations
WITH visits AS (
    SELECT *, observed_on - lag(observed_on) OVER (PARTITION BY tax_id ORDER BY observed_on) AS days_away
    FROM (SELECT DISTINCT tax_id, observed_on FROM stage_observations)
    WHERE length(tax_id) = 14 AND observed_on IS NOT NULL
), labelled AS (
    SELECT *, max(if(days_away <= 28, NULL, observed_on)) OVER (PARTITION BY tax_id ORDER BY observed_on) AS first_visit
    FROM visits
)
SELECT tax_id, first_visit, max(observed_on) AS last_visit, count(*) AS n_visits
FROM labelled
GROUP BY tax_id, first_visit
