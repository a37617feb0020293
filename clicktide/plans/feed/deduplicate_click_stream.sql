SELECT click_ms, ip, user_id, ad_id, province, city, min(arrived_ms) AS first_arrived_ms
FROM fed
GROUP BY ALL
