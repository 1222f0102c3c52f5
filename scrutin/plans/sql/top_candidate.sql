WITH cand AS (
    SELECT candidate_id, candidate_name, party, political_block FROM (
        SELECT *, row_number() OVER (
            PARTITION BY candidate_id
            ORDER BY candidate_name NULLS FIRST, party NULLS FIRST, political_block NULLS FIRST) AS rn
        FROM candidates WHERE candidate_id IS NOT NULL)
    WHERE rn = 1),
per AS (SELECT candidate_id, SUM(COALESCE(votes_count, 0)) AS v FROM city_minute_counts GROUP BY candidate_id),
best AS (SELECT candidate_id, v FROM per ORDER BY v DESC, candidate_id LIMIT 1)
SELECT best.candidate_id, COALESCE(cand.candidate_name, best.candidate_id) AS candidate_name, CAST(best.v AS BIGINT) AS votes
FROM best LEFT JOIN cand ON best.candidate_id = cand.candidate_id
UNION ALL
SELECT NULL, 'N/A', CAST(0 AS BIGINT) WHERE NOT EXISTS (SELECT 1 FROM city_minute_counts)
