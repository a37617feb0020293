WITH RECURSIVE reached(user_id, hops, nearest_listed) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM links SEMI JOIN user_blacklist USING (user_id)
    UNION ALL
    SELECT onward.user_id, min(hops) + 1, min(nearest_listed)
    FROM reached JOIN links USING (user_id) JOIN links AS onward USING (ip)
    WHERE onward.user_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY onward.user_id
)
SELECT * FROM (SELECT DISTINCT user_id FROM links) LEFT JOIN reached USING (user_id)
