WITH lead AS (
    SELECT department_code, block, votes, total FROM (
        SELECT department_code, block, COALESCE(votes_count, 0) AS votes,
               SUM(COALESCE(votes_count, 0)) OVER (PARTITION BY department_code) AS total,
               row_number() OVER (PARTITION BY department_code ORDER BY COALESCE(votes_count, 0) DESC, block) AS rn
        FROM department_block_counts)
    WHERE rn = 1)
SELECT department_code, CASE block WHEN 'extreme_gauche' THEN 'Extreme gauche' WHEN 'gauche' THEN 'Gauche' WHEN 'centre' THEN 'Centre'
    WHEN 'droite' THEN 'Droite' WHEN 'droite_nationale' THEN 'Droite nationale' WHEN 'autre' THEN 'Autre' ELSE block END AS leader_label, CAST(votes AS BIGINT) AS votes
FROM lead ORDER BY votes DESC, department_code
