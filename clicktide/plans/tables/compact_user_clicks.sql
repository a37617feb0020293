WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(click_day, '[0-9]{1,13}')
                  THEN strftime(epoch_ms(click_day::BIGINT), '%Y-%m-%d')
             WHEN regexp_full_match(click_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND year(try_cast(click_day AS DATE)) >= 1 THEN click_day
        END AS click_day)
    FROM stored_user_clicks
)
SELECT click_day, ip, user_id, ad_id, province, city, sum(click_count)::BIGINT AS click_count,
       count(*) AS source_rows
FROM dated
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
