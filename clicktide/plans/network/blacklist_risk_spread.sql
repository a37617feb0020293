WITH RECURSIVE marked AS (
    SELECT *, user_id IN (SELECT user_id FROM user_blacklist) AS is_listed FROM links
), spread AS (
    SELECT DISTINCT 0 AS iteration, user_id, is_listed, is_listed::DOUBLE AS risk FROM marked
    UNION ALL
    SELECT iteration + 1, user_id, is_listed, 0.15 * is_listed::DOUBLE + 0.85 * avg(risk)
    FROM (
        SELECT iteration, ip, avg(risk) AS risk FROM spread JOIN links USING (user_id) GROUP BY ALL
    )
    JOIN marked USING (ip)
    WHERE iteration < 10
    GROUP BY iteration, user_id, is_listed
)
SELECT user_id, is_listed, risk FROM spread WHERE iteration = 10
