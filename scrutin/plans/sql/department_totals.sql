SELECT department_code, CAST(SUM(COALESCE(votes_count, 0)) AS BIGINT) AS total
FROM department_block_counts
GROUP BY department_code
