-- uses: follow_counts
WITH RECURSIVE stations AS (
    SELECT
        tax_id,
        coalesce(n_follows, 0)::BIGINT AS n_follows,
        coalesce(n_followed, 0)::BIGINT AS n_followed,
        count(*) OVER () AS n
    FROM (SELECT follower AS tax_id, sum(times) AS n_follows FROM follow_counts GROUP BY 1)
    FULL JOIN (SELECT leader AS tax_id, sum(times) AS n_followed FROM follow_counts GROUP BY 1) USING (tax_id)
), scores AS (
    SELECT 0 AS step, tax_id, n_follows, n_followed, n, 1 / n AS score FROM stations
    UNION ALL
    SELECT
        step + 1, tax_id, n_follows, n_followed, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(n_follows = 0, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT leader AS tax_id, sum(score * times / n_follows) AS received
        FROM follow_counts
        JOIN scores ON scores.tax_id = follower
        GROUP BY leader
    ) USING (tax_id)
    WHERE step < 20
)
SELECT tax_id, n_follows, n_followed, score AS leader_score FROM scores WHERE step = 20
