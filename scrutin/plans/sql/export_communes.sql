WITH com AS (
    SELECT code, nom, codeDepartement, codeRegion, population FROM (
        SELECT *, row_number() OVER (
            PARTITION BY code
            ORDER BY nom NULLS FIRST, codeDepartement NULLS FIRST, codeRegion NULLS FIRST, population NULLS FIRST) AS rn
        FROM communes WHERE code IS NOT NULL AND code <> '' AND nom IS NOT NULL AND nom <> '')
    WHERE rn = 1)
SELECT code, nom, codeDepartement, codeRegion, population FROM com
