-- uses: row_verdicts
SELECT
    source_file,
    count(*) AS n_rows,
    count(*) - count(reason) AS n_valid,
    count(*) FILTER (reason = 'superseded') AS n_superseded,
    count(*) FILTER (reason = 'bad_tax_id') AS n_bad_tax_id,
    count(*) FILTER (reason = 'bad_date') AS n_bad_date,
    count(*) FILTER (reason = 'bad_price') AS n_bad_price,
    count(reason) / count(*) AS exclusion_rate,
    if(20 * count(reason) > count(*), 'warn', 'pass') AS status,
    min(observed_on) AS first_observed_on,
    max(observed_on) AS last_observed_on
FROM row_verdicts
GROUP BY source_file
