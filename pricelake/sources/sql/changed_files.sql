WITH folder AS (
    SELECT file_name, sha256(file_bytes) AS actual
    FROM landed_files
    WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, '/')
), ledger AS (
    SELECT entry_key[6:] AS file_name, sha256 AS recorded FROM ingest_ledger WHERE starts_with(entry_key, 'real:')
), bronze AS (
    SELECT DISTINCT source_file AS file_name, true AS stored FROM bronze_prices
)
SELECT
    file_name,
    actual IS NOT NULL AS in_folder,
    recorded IS NOT NULL AS in_ledger,
    stored IS NOT NULL AS in_bronze,
    CASE
        WHEN NOT in_folder THEN 'not_in_folder'
        WHEN NOT in_ledger THEN 'new'
        WHEN actual <> recorded THEN 'changed'
        WHEN NOT in_bronze THEN 'output_missing'
        ELSE 'unchanged'
    END AS reason,
    reason NOT IN ('not_in_folder', 'unchanged') AS needs_load
FROM folder
FULL JOIN ledger USING (file_name)
FULL JOIN bronze USING (file_name)
