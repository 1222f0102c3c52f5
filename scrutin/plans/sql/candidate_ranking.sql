WITH cand AS (
    SELECT candidate_id, candidate_name, party, political_block FROM (
        SELECT *, row_number() OVER (
            PARTITION BY candidate_id
            ORDER BY candidate_name NULLS FIRST, party NULLS FIRST, political_block NULLS FIRST) AS rn
        FROM candidates WHERE candidate_id IS NOT NULL)
    WHERE rn = 1),
per AS (SELECT candidate_id, SUM(COALESCE(votes_count, 0)) AS v FROM city_minute_counts GROUP BY candidate_id)
SELECT per.candidate_id, COALESCE(cand.candidate_name, per.candidate_id) AS candidate_name, CAST(v AS BIGINT) AS votes
FROM per LEFT JOIN cand ON per.candidate_id = cand.candidate_id
ORDER BY votes DESC, per.candidate_id
