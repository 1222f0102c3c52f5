WITH com AS (
    SELECT code, nom, codeDepartement, codeRegion, population FROM (
        SELECT *, row_number() OVER (
            PARTITION BY code
            ORDER BY nom NULLS FIRST, codeDepartement NULLS FIRST, codeRegion NULLS FIRST, population NULLS FIRST) AS rn
        FROM communes WHERE code IS NOT NULL AND code <> '' AND nom IS NOT NULL AND nom <> '')
    WHERE rn = 1),
parsed AS (
    SELECT CASE
        WHEN regexp_full_match(minute_bucket, '[0-9]+')
            THEN make_timestamp(CAST(minute_bucket AS BIGINT) * 1000)
        WHEN regexp_full_match(minute_bucket, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})')
            THEN make_timestamp(epoch_us(TRY_CAST(minute_bucket AS TIMESTAMPTZ)))
        END AS minute,
        city_code, candidate_id, COALESCE(votes_count, 0) AS n
    FROM city_minute_counts),
located AS (SELECT code, codeDepartement AS dep, population AS pop FROM com WHERE codeDepartement IS NOT NULL AND population > 0),
v AS (
    SELECT dep, code, pop, candidate_id, SUM(n) AS votes
    FROM parsed JOIN located ON code = city_code
    WHERE minute < TIMESTAMP '2026-03-15 14:00:00' GROUP BY dep, code, pop, candidate_id),
counted AS (SELECT * FROM (SELECT *, SUM(votes) OVER (PARTITION BY code) AS cast_votes FROM v) WHERE cast_votes > 0),
heard AS (SELECT dep, SUM(pop) AS pop FROM (SELECT DISTINCT dep, code, pop FROM counted) GROUP BY dep),
people AS (SELECT dep, SUM(pop) AS pop FROM located WHERE dep IN (SELECT dep FROM heard) GROUP BY dep),
in_department AS (
    SELECT counted.dep, candidate_id, SUM(votes / cast_votes * counted.pop) / ANY_VALUE(heard.pop) AS share
    FROM counted JOIN heard USING (dep) GROUP BY counted.dep, candidate_id),
country AS (
    SELECT candidate_id, SUM(share * pop) / (SELECT SUM(pop) FROM people) AS projected_share
    FROM in_department JOIN people USING (dep) GROUP BY candidate_id),
plain AS (SELECT candidate_id, SUM(votes) AS votes FROM counted GROUP BY candidate_id)
SELECT candidate_id, CAST(votes AS BIGINT) AS votes, votes / (SELECT SUM(votes) FROM plain) AS counted_share, projected_share
FROM plain JOIN country USING (candidate_id) WHERE votes > 0
