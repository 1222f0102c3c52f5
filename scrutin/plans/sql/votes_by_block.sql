WITH cand AS (
    SELECT candidate_id, candidate_name, party, political_block FROM (
        SELECT *, row_number() OVER (
            PARTITION BY candidate_id
            ORDER BY candidate_name NULLS FIRST, party NULLS FIRST, political_block NULLS FIRST) AS rn
        FROM candidates WHERE candidate_id IS NOT NULL)
    WHERE rn = 1),
per AS (SELECT candidate_id, SUM(COALESCE(votes_count, 0)) AS v FROM city_minute_counts GROUP BY candidate_id),
b AS (
    SELECT CASE WHEN COALESCE(cand.political_block, 'autre') = 'ecologiste' THEN 'gauche'
                ELSE COALESCE(cand.political_block, 'autre') END AS block, v
    FROM per LEFT JOIN cand ON per.candidate_id = cand.candidate_id)
SELECT block, CASE block WHEN 'extreme_gauche' THEN 'Extreme gauche' WHEN 'gauche' THEN 'Gauche' WHEN 'centre' THEN 'Centre'
    WHEN 'droite' THEN 'Droite' WHEN 'droite_nationale' THEN 'Droite nationale' WHEN 'autre' THEN 'Autre' ELSE block END AS label, CAST(SUM(v) AS BIGINT) AS votes
FROM b GROUP BY block ORDER BY votes DESC, block
