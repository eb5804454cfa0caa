-- uses: cleaned_bronze
SELECT gap.column_name, gap.raw_value, source_file, tax_id, product, observed_on
FROM (
    SELECT *, unnest([
        {column_name: 'state', raw_value: raw.state, is_missing: state IS NULL},
        {column_name: 'city', raw_value: raw.city, is_missing: city IS NULL},
        {column_name: 'product', raw_value: raw.product, is_missing: product IS NULL},
        {column_name: 'observed_on', raw_value: raw.observed_on, is_missing: observed_on IS NULL},
        {column_name: 'sale_price', raw_value: raw.sale_price, is_missing: sale_price IS NULL}
    ]) AS gap
    FROM cleaned_bronze
)
WHERE gap.is_missing
