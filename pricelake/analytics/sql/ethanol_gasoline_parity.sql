-- uses: validated_observations
SELECT
    date_trunc('week', observed_on)::DATE AS week,
    ethanol.state,
    count(*) AS n_pairs,
    median(ethanol.sale_price::DOUBLE / gasoline.sale_price::DOUBLE) AS median_ratio,
    count(*) FILTER (ethanol.sale_price <= 0.7 * gasoline.sale_price) AS n_ethanol_better
FROM validated_observations AS ethanol
JOIN validated_observations AS gasoline USING (tax_id, observed_on)
WHERE ethanol.product = 'ETANOL' AND gasoline.product = 'GASOLINA' AND ethanol.state IS NOT NULL
GROUP BY 1, 2
