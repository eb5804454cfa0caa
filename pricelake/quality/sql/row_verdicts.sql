-- Every staged row with the reason why validation discards it, or null if it is kept.
-- uses: ranked_versions
SELECT
    CASE
        WHEN length(tax_id) <> 14 THEN 'bad_tax_id'
        WHEN observed_on IS NULL THEN 'bad_date'
        WHEN version_rank > 1 THEN 'superseded'
        WHEN coalesce(sale_price, 0) <= 0 THEN 'bad_price'
    END AS reason,
    source_file, ingested_at, tax_id, product, observed_on, sale_price, purchase_price
FROM ranked_versions
