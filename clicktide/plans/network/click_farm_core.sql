WITH RECURSIVE peeled AS (
    SELECT 0 AS iteration, user_id, ip FROM links
    UNION ALL
    SELECT iteration + 1, user_id, ip
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY ip)) >= 3
                      AS stays
        FROM peeled
    )
    QUALIFY stays AND NOT bool_and(stays) OVER ()
), core AS (
    SELECT user_id, ip
    FROM peeled
    WHERE iteration = (SELECT max(iteration) FROM peeled)
    QUALIFY least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY ip)) >= 3
)
SELECT 'user' AS member_kind, user_id AS member_id, count(*) AS core_links FROM core GROUP BY ALL
UNION ALL
SELECT 'ip', ip, count(*) FROM core GROUP BY ALL
