SELECT CASE grouping(click_day, province, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'province' WHEN 3 THEN 'day' ELSE 'all'
       END AS rollup_level,
       click_day, province, city, count(*) AS click_count,
       count(DISTINCT user_id) AS user_count, count(DISTINCT ad_id) AS ad_count
FROM (SELECT *, strftime(timezone('UTC', clicked_at), '%Y-%m-%d') AS click_day FROM click_log)
WHERE clicked_at IS NOT NULL
GROUP BY ROLLUP (click_day, province, city)
HAVING count(*) > 0
