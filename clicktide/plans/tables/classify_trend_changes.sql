WITH counted AS (
    SELECT click_day, click_hour, click_minute, ad_id, count(*) AS new_count
    FROM logged
    GROUP BY ALL
), stored AS (
    SELECT click_day, click_hour, click_minute, ad_id,
           sum(coalesce(click_count, 0))::BIGINT AS old_count, count(*) AS found
    FROM stored_ad_trend
    GROUP BY ALL
)
SELECT counted.*, if(found IS NULL, 'insert', 'update') AS change_type, old_count,
       coalesce(found, 0) AS stored_rows
FROM counted LEFT JOIN stored USING (click_day, click_hour, click_minute, ad_id)
