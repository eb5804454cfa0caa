-- Bronze text, cleaned and typed, next to the raw row.
WITH trimmed AS (
    SELECT
        regexp_replace(COLUMNS(* EXCLUDE (source_file, ingested_at, raw)), '^\p{Zs}+|\p{Zs}+$', '', 'g'),
        source_file,
        ingested_at,
        raw
    FROM (
        SELECT * REPLACE (regexp_replace(city, '[ \t\n\f\r]+', ' ', 'g') AS city), bronze_prices AS raw
        FROM bronze_prices
    )
)
SELECT
    region_code,
    state,
    upper(city) AS city,
    station_name,
    coalesce(regexp_replace(tax_id, '\D', '', 'g'), '') AS tax_id,
    street,
    street_number,
    district,
    postcode,
    upper(product) AS product,
    CASE
        WHEN regexp_full_match(observed_on, '\d\d?/\d\d?/\d{4}') AND NOT ends_with(observed_on, '0000')
        THEN CAST(try_strptime(observed_on, '%d/%m/%Y') AS DATE)
    END AS observed_on,
    TRY_CAST(translate(sale_price, ',_', '.?') AS DECIMAL(10, 3)) AS sale_price,
    TRY_CAST(translate(purchase_price, ',_', '.?') AS DECIMAL(10, 3)) AS purchase_price,
    regexp_replace(regexp_replace(upper(unit), '[ \t\n\f\r]+', ' ', 'g'), ' ?/ ?', ' / ', 'g') AS unit,
    upper(brand) AS brand,
    source_file,
    ingested_at,
    raw
FROM trimmed
