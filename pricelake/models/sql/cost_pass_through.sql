-- uses: market_observations
SELECT
    state,
    product,
    count(*) AS n_observations,
    regr_slope(sale_price, purchase_price) AS slope,
    regr_intercept(sale_price, purchase_price) AS intercept,
    corr(sale_price, purchase_price) ** 2 AS r_squared
FROM market_observations
WHERE has_margin AND sale_price BETWEEN 0.5 AND 25
GROUP BY state, product
HAVING count(*) >= 10 AND count(DISTINCT sale_price) > 1 AND count(DISTINCT purchase_price) > 1
