-- uses: market_observations, weekly_summary
SELECT
    tax_id, product, observed_on, week, state, city, sale_price, median_price, p25_price, p75_price,
    if(sale_price > p75_price, 'high', 'low') AS side
FROM market_observations
JOIN weekly_summary USING (week, state, product)
WHERE sale_price NOT BETWEEN p25_price - 1.5 * (p75_price - p25_price) AND p75_price + 1.5 * (p75_price - p25_price)
