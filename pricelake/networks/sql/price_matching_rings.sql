-- uses: price_matching_pairs
WITH RECURSIVE links (tax_id, partner) AS (
    SELECT DISTINCT unnest([tax_id_a, tax_id_b]), unnest([tax_id_b, tax_id_a]) FROM price_matching_pairs
), reachable (tax_id, other) AS (
    SELECT tax_id, tax_id FROM links
    UNION
    SELECT reachable.tax_id, links.partner FROM reachable JOIN links ON links.tax_id = reachable.other
)
SELECT
    tax_id,
    ring_id,
    count(*) OVER ring AS ring_size,
    (sum(n_partners) OVER ring // 2)::BIGINT AS ring_links,
    n_partners
FROM (SELECT tax_id, min(other) AS ring_id FROM reachable GROUP BY tax_id)
JOIN (SELECT tax_id, count(*) AS n_partners FROM links GROUP BY tax_id) USING (tax_id)
WINDOW ring AS (PARTITION BY ring_id)
