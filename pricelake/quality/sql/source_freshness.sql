SELECT
    as_of,
    newest_ingested_at,
    date_diff('microsecond', newest_ingested_at, as_of) / 86400e6 AS age_days,
    CASE WHEN age_days <= 45 THEN 'pass' WHEN age_days <= 120 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT
        unnest([TIMESTAMP '2025-08-01', TIMESTAMP '2025-09-15', TIMESTAMP '2025-12-01']) AS as_of,
        (SELECT max(ingested_at) FROM bronze_prices) AS newest_ingested_at
)
