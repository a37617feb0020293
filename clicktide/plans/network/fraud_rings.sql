WITH RECURSIVE spokes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY ip) AS neighbour FROM links
), edges AS (
    SELECT user_id, neighbour FROM spokes UNION SELECT neighbour, user_id FROM spokes
), smallest(user_id, ring_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM links
    UNION ALL
    SELECT neighbour, min(smallest.ring_id)
    FROM smallest
    JOIN edges USING (user_id)
    JOIN recurring.smallest AS known ON known.user_id = neighbour
    WHERE smallest.ring_id < known.ring_id
    GROUP BY neighbour
), totals AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT ip) AS ring_ips,
           count(DISTINCT user_id) FILTER (user_id IN (SELECT user_id FROM user_blacklist))
               AS listed_users
    FROM smallest JOIN links USING (user_id)
    GROUP BY ring_id
)
SELECT * FROM smallest JOIN totals USING (ring_id)
