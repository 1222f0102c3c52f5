SELECT CAST(COALESCE(SUM(COALESCE(votes_count, 0)), 0) AS BIGINT) AS total_votes
FROM city_minute_counts
