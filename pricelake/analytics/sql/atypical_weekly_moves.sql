-- uses: weekly_summary
WITH changes AS (
    SELECT *, median_change::DECIMAL(24, 4)::DECIMAL(26, 6) AS change
    FROM weekly_summary
    WHERE product IS NOT NULL AND median_change IS NOT NULL
), centred AS (
    SELECT *, median(change) OVER (PARTITION BY state, product) AS usual FROM changes
), scaled AS (
    SELECT *, median(abs(change - usual)) OVER (PARTITION BY state, product) AS deviation FROM centred
)
SELECT
    week, state, product, median_price, median_change,
    usual::DOUBLE AS usual_change,
    deviation::DOUBLE AS usual_deviation,
    if(change > usual, 'up', 'down') AS direction
FROM scaled
WHERE deviation > 0 AND abs(change - usual) > 5 * deviation
