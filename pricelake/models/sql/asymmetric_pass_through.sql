-- uses: market_observations
-- The gap between the slopes is the coefficient of the rise once the whole cost change is regressed out.
WITH steps AS (
    SELECT
        state,
        product,
        (sale_price - lag(sale_price) OVER visits)::DOUBLE AS sale,
        (purchase_price - lag(purchase_price) OVER visits)::DOUBLE AS cost
    FROM market_observations
    WHERE has_margin AND sale_price BETWEEN 0.5 AND 25
    WINDOW visits AS (PARTITION BY tax_id, product ORDER BY observed_on)
    QUALIFY observed_on - lag(observed_on) OVER visits <= 28
), scoped AS (
    SELECT unnest([state, NULL]) AS state, product, sale, cost, greatest(cost, 0) AS rise FROM steps
), netted AS (
    SELECT
        *,
        sale - regr_intercept(sale, cost) OVER scope - cost * regr_slope(sale, cost) OVER scope AS net_sale,
        rise - regr_intercept(rise, cost) OVER scope - cost * regr_slope(rise, cost) OVER scope AS net_rise
    FROM scoped
    WINDOW scope AS (PARTITION BY state, product)
), fits AS (
    SELECT
        state,
        product,
        count(*) AS n_steps,
        regr_slope(net_sale, net_rise) AS gap,
        regr_slope(sale, cost) - gap * regr_slope(rise, cost) AS fall_slope,
        regr_syy(net_sale, net_rise) - gap * regr_sxy(net_sale, net_rise) AS residual,
        regr_sxx(net_sale, net_rise) AS spread
    FROM netted
    GROUP BY state, product
    HAVING count(*) >= 30 AND count(DISTINCT cost) >= 3 AND min(cost) < 0 AND max(cost) > 0
)
SELECT
    state,
    product,
    n_steps,
    fall_slope + gap AS rise_slope,
    fall_slope,
    CASE WHEN residual >= 1e-9 THEN gap / sqrt(residual / (n_steps - 3) / spread) END AS t_statistic,
    CASE WHEN t_statistic > 1.96 THEN 'rises_faster' WHEN t_statistic < -1.96 THEN 'falls_faster' ELSE 'undecided' END
        AS verdict
FROM fits
