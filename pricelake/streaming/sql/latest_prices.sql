-- uses: successive_visits
SELECT DISTINCT ON (tax_id, product)
    tax_id, product, observed_on, sale_price, brand, state, city, previous_on, previous_price
FROM successive_visits
ORDER BY tax_id, product, observed_on DESC
