WITH busiest AS (
    SELECT city_code FROM city_minute_counts GROUP BY city_code ORDER BY COUNT(*) DESC, city_code LIMIT 1)
SELECT c.city_code, c.minute_bucket, c.candidate_id, c.votes_count
FROM city_minute_counts c JOIN busiest b ON c.city_code = b.city_code
ORDER BY c.minute_bucket DESC, c.candidate_id
LIMIT 100
