-- uses: market_observations
WITH suspects AS (
    SELECT
        *,
        floor(median(thousandths) FILTER (sale_price BETWEEN 0.5 AND 25) OVER (PARTITION BY week, state, product))
            AS usual
    FROM market_observations
    QUALIFY sale_price NOT BETWEEN 0.5 AND 25
), tried AS (
    SELECT
        *,
        [thousandths * 10 ** n FOR n IN range(1, 9)] || [floor(thousandths / 10 ** n) FOR n IN range(1, 9)] AS shifts
    FROM suspects
)
SELECT
    tax_id, product, observed_on, source_file, sale_price,
    CAST(usual / 1000 AS DECIMAL(10, 3)) AS median_price,
    CAST([price FOR price IN shifts IF abs(price / usual - 1) <= 0.25][1] / 1000 AS DECIMAL(10, 3)) AS suggested_price
FROM tried
