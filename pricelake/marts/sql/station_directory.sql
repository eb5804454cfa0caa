-- uses: station_dim
SELECT
    *,
    md5(state || '-' || city) AS locality_id,
    tax_id[:8] AS company,
    count(*) OVER (PARTITION BY tax_id[:8]) AS company_stations
FROM station_dim
