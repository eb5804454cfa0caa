-- uses: validated_observations
WITH RECURSIVE addresses AS (
    SELECT DISTINCT tax_id, state, city, upper(street) AS street, street_number
    FROM validated_observations
    WHERE state <> '' AND city <> '' AND street <> '' AND regexp_matches(street_number, '[0-9]')
), links AS (
    SELECT a.tax_id, b.tax_id AS partner
    FROM addresses AS a
    JOIN addresses AS b USING (state, city, street, street_number)
), reachable (tax_id, other) AS (
    SELECT tax_id, tax_id FROM validated_observations
    UNION
    SELECT reachable.tax_id, links.partner FROM reachable JOIN links ON links.tax_id = reachable.other
)
SELECT tax_id, group_id, group_size, coalesce(n_addresses, 0) AS n_addresses
FROM (SELECT tax_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY tax_id)
LEFT JOIN (SELECT tax_id, count(*) AS n_addresses FROM addresses GROUP BY tax_id) USING (tax_id)
