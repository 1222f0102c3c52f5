WITH com AS (
    SELECT code, nom, codeDepartement, codeRegion, population FROM (
        SELECT *, row_number() OVER (
            PARTITION BY code
            ORDER BY nom NULLS FIRST, codeDepartement NULLS FIRST, codeRegion NULLS FIRST, population NULLS FIRST) AS rn
        FROM communes WHERE code IS NOT NULL AND code <> '' AND nom IS NOT NULL AND nom <> '')
    WHERE rn = 1),
per AS (SELECT city_code, SUM(COALESCE(votes_count, 0)) AS v FROM city_minute_counts GROUP BY city_code),
located AS (
    SELECT com.codeDepartement AS department_code, com.population, COALESCE(per.v, 0) AS v
    FROM com LEFT JOIN per ON per.city_code = com.code
    WHERE com.codeDepartement IS NOT NULL AND com.population > 0)
SELECT department_code, CAST(SUM(v) AS BIGINT) AS votes, CAST(SUM(population) AS BIGINT) AS population,
       CAST(SUM(v) AS DOUBLE) / CAST(SUM(population) AS DOUBLE) AS turnout
FROM located GROUP BY department_code
