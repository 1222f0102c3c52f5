WITH cand AS (
    SELECT candidate_id, candidate_name, party, political_block FROM (
        SELECT *, row_number() OVER (
            PARTITION BY candidate_id
            ORDER BY candidate_name NULLS FIRST, party NULLS FIRST, political_block NULLS FIRST) AS rn
        FROM candidates WHERE candidate_id IS NOT NULL)
    WHERE rn = 1)
SELECT candidate_id, candidate_name, party, political_block FROM cand
