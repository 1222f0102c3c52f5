SELECT department_code, block, votes_count
FROM department_block_counts
WHERE department_code = '13'
ORDER BY block
