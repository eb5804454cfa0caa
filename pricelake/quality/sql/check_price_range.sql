-- uses: price_fact
SELECT observation_id, product, observed_on, sale_price FROM price_fact WHERE sale_price NOT BETWEEN 0.5 AND 25
