-- uses: row_verdicts
SELECT
    count(*) AS n_staged,
    count(*) - count(reason) AS n_validated,
    count(reason) AS n_excluded,
    round(avg((reason IS NOT NULL)::INT) * 10000) / 10000 AS exclusion_rate,
    if(20 * n_excluded > n_staged, 'warn', 'pass') AS status
FROM row_verdicts
