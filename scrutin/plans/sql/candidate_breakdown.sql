SELECT candidate_id, city_code, minute_bucket, votes_count
FROM city_minute_counts
WHERE candidate_id = 'C04'
ORDER BY city_code, minute_bucket DESC
LIMIT 100
