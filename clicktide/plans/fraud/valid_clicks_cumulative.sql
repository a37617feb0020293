SELECT click_ms, ip, user_id, ad_id, province, city, min(arrived_ms) AS arrived_ms
FROM logged
GROUP BY ALL
HAVING count(*) = 1
