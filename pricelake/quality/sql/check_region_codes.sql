-- uses: stage_observations
WITH usual AS (
    SELECT DISTINCT ON (state) state, region_code AS usual_code
    FROM (SELECT state, region_code, count(*) AS n FROM stage_observations WHERE region_code IS NOT NULL GROUP BY ALL)
    ORDER BY state, n DESC, region_code DESC
)
SELECT source_file, state, region_code, usual_code, count(*) AS n_rows
FROM stage_observations
JOIN usual USING (state)
WHERE region_code <> usual_code
GROUP BY ALL
