-- How often each station follows each other one's price moves.
-- uses: successive_visits
WITH moves AS (
    SELECT
        tax_id, product, observed_on, state, city,
        upper(district) AS district,
        sale_price > previous_price AS is_rise
    FROM successive_visits
    WHERE sale_price <> previous_price AND state <> '' AND city <> '' AND district <> ''
)
SELECT follower.tax_id AS follower, leader.tax_id AS leader, count(*) AS times
FROM moves AS follower
JOIN moves AS leader USING (product, state, city, district, is_rise)
WHERE follower.tax_id <> leader.tax_id AND follower.observed_on - leader.observed_on BETWEEN 1 AND 7
GROUP BY 1, 2
