WITH v AS (
    SELECT city_code, candidate_id, SUM(COALESCE(votes_count, 0)) AS votes FROM city_minute_counts GROUP BY ALL),
s AS (
    SELECT *, SUM(votes) OVER c AS total, MAX(votes) OVER c AS best,
           list(votes) OVER c AS every
    FROM v WINDOW c AS (PARTITION BY city_code)),
t AS (SELECT *, len(list_filter(every, lambda x: x * 10 >= total)) AS tenths FROM s WHERE total > 0)
SELECT city_code, candidate_id, CAST(votes AS BIGINT) AS votes, votes / total AS share,
       CASE WHEN votes * 2 > total THEN 'elected'
            WHEN best * 2 > total THEN 'not_elected'
            WHEN votes * 10 >= total OR (tenths < 2 AND votes >= list_sort(every, 'DESC')[2]) THEN 'qualified'
            ELSE 'eliminated' END AS outcome
FROM t
