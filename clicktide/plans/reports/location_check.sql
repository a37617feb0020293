SELECT province, city,
       CASE WHEN coalesce(province, '') = '' OR coalesce(city, '') = '' THEN 'missing'
            WHEN EXISTS (FROM province_cities AS known
                         WHERE known.province = place.province AND known.city = place.city)
                 THEN 'ok'
            WHEN province NOT IN (SELECT province FROM province_cities) THEN 'unknown_province'
            WHEN city IN (SELECT city FROM province_cities) THEN 'wrong_province'
            ELSE 'unknown_city'
       END AS verdict,
       click_count
FROM (SELECT province, city, count(*) AS click_count FROM click_log GROUP BY ALL) AS place
