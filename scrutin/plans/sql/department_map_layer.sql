WITH lead AS (
    SELECT department_code, block, votes, total FROM (
        SELECT department_code, block, COALESCE(votes_count, 0) AS votes,
               SUM(COALESCE(votes_count, 0)) OVER (PARTITION BY department_code) AS total,
               row_number() OVER (PARTITION BY department_code ORDER BY COALESCE(votes_count, 0) DESC, block) AS rn
        FROM department_block_counts)
    WHERE rn = 1),
shares AS (
    SELECT department_code, block,
           CASE WHEN total = 0 THEN CAST(0 AS DOUBLE) ELSE CAST(votes AS DOUBLE) / CAST(total AS DOUBLE) END AS share
    FROM lead),
shaped AS (
    SELECT d.properties.code AS code, d.properties.nom AS nom, s.block,
           CASE WHEN s.block IS NULL THEN CAST(0.3 AS DOUBLE) ELSE s.share END AS share
    FROM departments d LEFT JOIN shares s ON d.properties.code = s.department_code)
SELECT code, nom, block, share,
       CASE block WHEN 'extreme_gauche' THEN '#8B0000' WHEN 'gauche' THEN '#E3001B' WHEN 'centre' THEN '#FF9900'
           WHEN 'droite' THEN '#003189' WHEN 'droite_nationale' THEN '#0D2680' WHEN 'autre' THEN '#808080'
           ELSE '#cccccc' END AS color,
       CAST(0.35 AS DOUBLE) + CAST(0.55 AS DOUBLE) * share AS intensity
FROM shaped
