-- uses: validated_observations
WITH figures AS (
    SELECT
        CAST(date_trunc('week', observed_on) AS DATE) AS week,
        state,
        product,
        count(*) AS n_observations,
        [
            CAST(floor(thousandths) / 1000 AS DECIMAL(10, 3))
            FOR thousandths IN quantile_cont(CAST(sale_price * 1000 AS BIGINT), [0.25, 0.5, 0.75])
        ] AS quartiles,
        min(sale_price) AS min_price,
        max(sale_price) AS max_price
    FROM validated_observations
    WHERE state IS NOT NULL AND city IS NOT NULL
    GROUP BY 1, 2, 3
), compared AS (
    SELECT *, lag(quartiles[2]) OVER (PARTITION BY state, product ORDER BY week) AS previous FROM figures
)
SELECT
    week, state, region, product, n_observations,
    quartiles[2] AS median_price,
    quartiles[1] AS p25_price,
    quartiles[3] AS p75_price,
    min_price,
    max_price,
    round((quartiles[2] - previous)::DOUBLE / previous::DOUBLE * 10000) / 10000 + 0.0 AS median_change
FROM compared
LEFT JOIN states USING (state)
