SELECT 'city_minute_counts' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM city_minute_counts
UNION ALL
SELECT 'department_block_counts', CAST(COUNT(*) AS BIGINT) FROM department_block_counts
