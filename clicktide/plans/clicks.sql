-- The clicks in the archive's tables, in the forms that the other statements build on.
WITH logged AS (
    SELECT floor(epoch_us(clicked_at) / 1000)::BIGINT AS click_ms,
           ip, user_id, ad_id, province, city,
           floor(epoch_us(arrived_at) / 1000)::BIGINT AS arrived_ms,
           floor(arrived_ms / 5000)::BIGINT * 5000 AS batch_ms,
           floor(click_ms / 60000)::BIGINT * 60000 AS minute_ms,
           strftime(epoch_ms(click_ms), '%Y-%m-%d') AS click_day,
           strftime(epoch_ms(click_ms), '%H') AS click_hour,
           strftime(epoch_ms(click_ms), '%M') AS click_minute
    FROM click_log
    WHERE COLUMNS(*) IS NOT NULL
), judged_log AS (
    SELECT *, count(*) OVER copies = 1 AS is_valid
    FROM logged
    WINDOW copies AS (PARTITION BY batch_ms, click_ms, ip, user_id, ad_id, province, city)
), unlisted_log AS (
    SELECT * FROM logged ANTI JOIN user_blacklist USING (user_id)
), flagged_users AS (
    SELECT DISTINCT user_id
    FROM judged_log
    WHERE is_valid
    GROUP BY click_day, user_id, ad_id
    HAVING count(*) > 50
), links AS (
    SELECT DISTINCT user_id, ip FROM logged
), records AS (
    SELECT topic, partition_id, record_offset, record_key, payload,
           floor(epoch_us(arrived_at) / 1000)::BIGINT AS arrived_ms,
           floor(arrived_ms / 5000)::BIGINT * 5000 AS batch_ms,
           string_split(payload, chr(9)) AS fields,
           CASE WHEN payload IS NULL OR len(fields) < 6 THEN 'missing_field'
                WHEN list_contains(fields[1:6], '') THEN 'empty_field'
                WHEN NOT regexp_full_match(fields[1], '[0-9]+') THEN 'bad_timestamp'
                WHEN length(fields[1]) > 13 THEN 'timestamp_out_of_range'
           END AS reason
    FROM click_feed
), fed AS (
    SELECT topic, partition_id, record_offset, arrived_ms, batch_ms,
           try_cast(fields[1] AS BIGINT) AS click_ms, fields[2] AS ip, fields[3] AS user_id,
           fields[4] AS ad_id, fields[5] AS province, fields[6] AS city,
           strftime(try(epoch_ms(click_ms)), '%Y-%m-%d') AS click_day,
           strftime(try(epoch_ms(click_ms)), '%H') AS click_hour,
           strftime(try(epoch_ms(click_ms)), '%M') AS click_minute
    FROM records
    WHERE reason IS NULL
), judged_feed AS (
    SELECT *, count(*) OVER copies = 1 AS is_valid
    FROM fed
    WINDOW copies AS (PARTITION BY batch_ms, click_ms, ip, user_id, ad_id, province, city)
), unlisted_feed AS (
    SELECT * FROM judged_feed ANTI JOIN user_blacklist USING (user_id)
)
