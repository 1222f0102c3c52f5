WITH lead AS (
    SELECT department_code, block, votes, total FROM (
        SELECT department_code, block, COALESCE(votes_count, 0) AS votes,
               SUM(COALESCE(votes_count, 0)) OVER (PARTITION BY department_code) AS total,
               row_number() OVER (PARTITION BY department_code ORDER BY COALESCE(votes_count, 0) DESC, block) AS rn
        FROM department_block_counts)
    WHERE rn = 1)
SELECT department_code, block, CAST(votes AS BIGINT) AS votes, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN CAST(0 AS DOUBLE) ELSE CAST(votes AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM lead
