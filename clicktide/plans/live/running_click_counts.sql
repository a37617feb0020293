SELECT click_ms, ip, user_id, ad_id, province, city, count(*) AS click_count FROM fed GROUP BY ALL
