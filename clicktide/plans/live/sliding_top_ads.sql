SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, ad_id)::INTEGER
           AS ad_rank,
       ad_id, count(*) AS click_count
FROM (SELECT ad_id, minute_ms + 60000 * unnest(range(1, 31)) AS window_end_ms FROM unlisted_log)
GROUP BY window_end_ms, ad_id
QUALIFY ad_rank <= 5
