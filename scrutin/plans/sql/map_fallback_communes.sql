WITH com AS (
    SELECT code, nom, codeDepartement, codeRegion, population FROM (
        SELECT *, row_number() OVER (
            PARTITION BY code
            ORDER BY nom NULLS FIRST, codeDepartement NULLS FIRST, codeRegion NULLS FIRST, population NULLS FIRST) AS rn
        FROM communes WHERE code IS NOT NULL AND code <> '' AND nom IS NOT NULL AND nom <> '')
    WHERE rn = 1),
per AS (SELECT city_code, SUM(COALESCE(votes_count, 0)) AS v FROM city_minute_counts GROUP BY city_code),
top AS (SELECT city_code, v FROM per ORDER BY v DESC, city_code LIMIT 15)
SELECT top.city_code, COALESCE(com.nom, top.city_code) AS commune_name, CAST(v AS BIGINT) AS votes
FROM top LEFT JOIN com ON top.city_code = com.code
WHERE NOT EXISTS (SELECT 1 FROM department_block_counts)
ORDER BY votes DESC, top.city_code
