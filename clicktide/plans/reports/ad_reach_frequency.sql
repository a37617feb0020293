SELECT ad_id, frequency, count(*) AS user_count,
       (sum(count(*)) OVER (PARTITION BY ad_id ORDER BY frequency DESC))::BIGINT AS users_at_least
FROM (SELECT ad_id, user_id, count(*) AS frequency FROM unlisted_log GROUP BY ALL)
GROUP BY ad_id, frequency
