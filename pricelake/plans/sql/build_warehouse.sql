-- uses: quality_report
WITH relations (table_name, layer, kind, n_rows) AS (
    SELECT 'states', 'apoio', 'table', count(*) FROM states
    UNION ALL SELECT 'stage_observations', 'staging', 'view', count(*) FROM stage_observations
    UNION ALL SELECT 'validated_observations', 'staging', 'view', count(*) FROM validated_observations
    UNION ALL SELECT 'product_dim', 'marts', 'table', count(*) FROM product_dim
    UNION ALL SELECT 'locality_dim', 'marts', 'table', count(*) FROM locality_dim
    UNION ALL SELECT 'station_dim', 'marts', 'table', count(*) FROM station_dim
    UNION ALL SELECT 'price_fact', 'marts', 'table', count(*) FROM price_fact
    UNION ALL SELECT 'weekly_summary', 'marts', 'table', count(*) FROM weekly_summary
), checked AS (
    SELECT
        table_name, layer, kind, n_rows,
        count(*) AS n_checks,
        count(*) FILTER (status = 'warn') AS n_warnings,
        count(*) FILTER (status = 'error') AS n_errors
    FROM relations
    JOIN quality_report USING (table_name)
    GROUP BY ALL
)
SELECT *, sum(n_errors) OVER () = 0 AS published FROM checked
