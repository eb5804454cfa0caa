-- uses: successive_visits
SELECT
    tax_id, product, observed_on, sale_price, previous_on, previous_price,
    if(sale_price > previous_price, 'up', 'down') AS direction,
    sale_price::DOUBLE / previous_price::DOUBLE AS price_ratio
FROM successive_visits
WHERE 10 * abs(sale_price - previous_price) > previous_price
