WITH listed AS (
    SELECT user_id FROM user_blacklist UNION SELECT user_id FROM flagged_users
), streamed AS (
    SELECT floor(epoch_us(arrived_at) / 5000000)::BIGINT * 5000 AS batch_ms,
           try_cast(fields[1] AS BIGINT) AS click_ms, fields[2] AS ip, fields[3] AS user_id,
           fields[4] AS ad_id, fields[5] AS province, fields[6] AS city
    FROM (SELECT *, string_split(payload, chr(9)) AS fields
          FROM (FROM click_feed UNION ALL FROM click_backlog))
    WHERE regexp_matches(payload, '\A[0-9]{1,13}(\t[^\t]+){5}')
), both_phases AS (
    SELECT *, strftime(epoch_ms(click_ms), '%Y-%m-%d') AS click_day,
           strftime(epoch_ms(click_ms), '%H') AS click_hour,
           strftime(epoch_ms(click_ms), '%M') AS click_minute
    FROM (
        SELECT *, count(*) OVER (
            PARTITION BY batch_ms, click_ms, ip, user_id, ad_id, province, city) = 1 AS is_valid
        FROM streamed
        UNION ALL BY NAME
        SELECT click_ms, ip, user_id, ad_id, province, city, is_valid FROM judged_log
    ) ANTI JOIN listed USING (user_id)
), totals AS (
    SELECT user_id, batch_ms, count(*) OVER so_far AS total
    FROM both_phases
    WHERE is_valid
    WINDOW so_far AS (PARTITION BY click_day, user_id, ad_id ORDER BY batch_ms NULLS FIRST)
), bans AS (
    SELECT user_id, min(batch_ms) AS listed_ms FROM totals WHERE total > 50 GROUP BY ALL
), kept AS (
    SELECT * FROM both_phases LEFT JOIN bans USING (user_id)
    WHERE coalesce(batch_ms <= listed_ms, true)
)
SELECT table_name, click_day, click_hour, click_minute, ip, user_id, ad_id, province, city,
       click_count
FROM (
    SELECT 'blacklist' AS table_name, user_id
    FROM (SELECT user_id FROM listed UNION SELECT user_id FROM bans)
    UNION ALL BY NAME
    SELECT 'user_clicks' AS table_name, click_day, ip, user_id, ad_id, province, city,
           count(*) AS click_count
    FROM kept WHERE is_valid GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'ad_counts' AS table_name, click_day, ad_id, province, city, count(*) AS click_count
    FROM kept GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'top_ads' AS table_name, click_day, province, ad_id, count(*) AS click_count
    FROM kept GROUP BY click_day, province, ad_id
    QUALIFY row_number() OVER (PARTITION BY click_day, province ORDER BY count(*) DESC, ad_id) <= 5
    UNION ALL BY NAME
    SELECT 'ad_trend' AS table_name, click_day, click_hour, click_minute, ad_id,
           count(*) AS click_count
    FROM kept GROUP BY ALL
)
