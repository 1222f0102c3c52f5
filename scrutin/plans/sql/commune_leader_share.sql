WITH per AS (
    SELECT city_code, candidate_id, SUM(COALESCE(votes_count, 0)) AS votes
    FROM city_minute_counts GROUP BY city_code, candidate_id),
ranked AS (
    SELECT *, SUM(votes) OVER (PARTITION BY city_code) AS total,
           row_number() OVER (PARTITION BY city_code ORDER BY votes DESC, candidate_id) AS rn
    FROM per)
SELECT city_code, candidate_id, CAST(votes AS BIGINT) AS votes, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN CAST(0 AS DOUBLE) ELSE CAST(votes AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM ranked WHERE rn = 1
