WITH parsed AS (
    SELECT CASE
        WHEN regexp_full_match(minute_bucket, '[0-9]+')
            THEN make_timestamp(CAST(minute_bucket AS BIGINT) * 1000)
        WHEN regexp_full_match(minute_bucket, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})')
            THEN make_timestamp(epoch_us(TRY_CAST(minute_bucket AS TIMESTAMPTZ)))
        END AS minute,
        votes_count
    FROM city_minute_counts)
SELECT minute, CAST(SUM(COALESCE(votes_count, 0)) AS BIGINT) AS votes
FROM parsed WHERE minute IS NOT NULL
GROUP BY minute ORDER BY minute
