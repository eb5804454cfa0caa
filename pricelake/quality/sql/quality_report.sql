-- uses: product_dim, locality_dim, station_dim, price_fact, weekly_summary
-- uses: check_price_range, check_negative_margin_share, check_exclusion_rate
WITH key_values (table_name, target, value) AS (
    SELECT 'states', 'state', state FROM states
    UNION ALL SELECT 'validated_observations', 'observation_id', observation_id FROM validated_observations
    UNION ALL SELECT 'price_fact', 'observation_id', observation_id FROM price_fact
    UNION ALL SELECT 'product_dim', 'product', product FROM product_dim
    UNION ALL SELECT 'locality_dim', 'locality_id', locality_id FROM locality_dim
    UNION ALL SELECT 'station_dim', 'tax_id', tax_id FROM station_dim
), key_counts AS (
    SELECT table_name, target, value, n
    FROM (
        VALUES
            ('states', 'state'), ('validated_observations', 'observation_id'), ('price_fact', 'observation_id'),
            ('product_dim', 'product'), ('locality_dim', 'locality_id'), ('station_dim', 'tax_id')
    ) AS checked (table_name, target)
    LEFT JOIN (SELECT *, count(*) AS n FROM key_values GROUP BY ALL) USING (table_name, target)
), outcomes (table_name, check_kind, target, failures) AS (
    SELECT table_name, 'not_null', target, coalesce(sum(n) FILTER (value IS NULL), 0) FROM key_counts GROUP BY 1, 3
    UNION ALL SELECT table_name, 'unique', target, count(value) FILTER (n > 1) FROM key_counts GROUP BY 1, 3
    UNION ALL SELECT 'stage_observations', 'not_null', 'observed_on', count(*) - count(observed_on)
        FROM stage_observations
    UNION ALL SELECT 'validated_observations', 'not_null', 'sale_price', count(*) - count(sale_price)
        FROM validated_observations
    UNION ALL SELECT 'validated_observations', 'not_null', 'tax_id', count(*) - count(tax_id)
        FROM validated_observations
    UNION ALL SELECT 'locality_dim', 'not_null', 'region', count(*) - count(region) FROM locality_dim
    UNION ALL SELECT 'price_fact', 'not_null', 'sale_price', count(*) - count(sale_price) FROM price_fact
    UNION ALL SELECT 'price_fact', 'not_null', 'locality_id', count(*) - count(locality_id) FROM price_fact
    UNION ALL SELECT 'weekly_summary', 'not_null', 'median_price', count(*) - count(median_price) FROM weekly_summary
    UNION ALL SELECT 'weekly_summary', 'not_null', 'n_observations', count(*) - count(n_observations)
        FROM weekly_summary
    UNION ALL SELECT 'locality_dim', 'unique_combination', 'state,city', count(*)
        FROM (SELECT 1 FROM locality_dim GROUP BY state, city HAVING count(*) > 1)
    UNION ALL SELECT 'weekly_summary', 'unique_combination', 'week,state,product', count(*)
        FROM (SELECT 1 FROM weekly_summary GROUP BY week, state, product HAVING count(*) > 1)
    UNION ALL SELECT 'product_dim', 'accepted_values', 'category', count(DISTINCT category)
        FROM product_dim WHERE category NOT IN ('Combustíveis líquidos', 'Gás veicular')
    UNION ALL SELECT 'price_fact', 'relationship', 'tax_id', count(tax_id)
        FROM price_fact ANTI JOIN station_dim USING (tax_id)
    UNION ALL SELECT 'price_fact', 'relationship', 'product', count(product)
        FROM price_fact ANTI JOIN product_dim USING (product)
    UNION ALL SELECT 'price_fact', 'relationship', 'locality_id', count(locality_id)
        FROM price_fact ANTI JOIN locality_dim USING (locality_id)
    UNION ALL SELECT 'price_fact', 'range', 'sale_price', count(*) FROM check_price_range
    UNION ALL SELECT 'validated_observations', 'negative_margin_share', '*', (status = 'warn')::INT
        FROM check_negative_margin_share
    UNION ALL SELECT 'validated_observations', 'exclusion_rate', '*', (status = 'warn')::INT FROM check_exclusion_rate
)
SELECT
    table_name, check_kind, target,
    if(target = '*', 'warn', 'error') AS severity,
    failures::BIGINT AS failures,
    if(failures = 0, 'pass', severity) AS status
FROM outcomes
