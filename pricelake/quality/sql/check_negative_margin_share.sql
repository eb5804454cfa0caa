-- uses: validated_observations
SELECT
    count(*) AS n_with_margin,
    count(nullif(is_negative_margin, false)) AS n_negative,
    round(avg(is_negative_margin::INT) * 10000) / 10000 AS negative_share,
    if(20 * n_negative > n_with_margin, 'warn', 'pass') AS status
FROM validated_observations
WHERE has_margin
