SELECT city_code, minute_bucket, candidate_id, votes_count
FROM city_minute_counts
ORDER BY city_code, minute_bucket, candidate_id
LIMIT 20
