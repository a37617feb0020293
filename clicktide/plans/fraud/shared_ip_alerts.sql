SELECT click_day, ip, list(first_ms ORDER BY first_ms)[6] AS alert_ms
FROM (SELECT click_day, ip, user_id, min(arrived_ms) AS first_ms FROM logged GROUP BY ALL)
GROUP BY click_day, ip
HAVING count(*) > 5
