SELECT click_day, province, ad_id, count(*) AS click_count,
       row_number() OVER (PARTITION BY click_day, province ORDER BY count(*) DESC, ad_id)::INTEGER
           AS ad_rank
FROM unlisted_feed
GROUP BY click_day, province, ad_id
QUALIFY ad_rank <= 5
UNION ALL
SELECT click_day, province, ad_id, click_count, NULL
FROM stored_top_ads ANTI JOIN unlisted_feed USING (click_day, province)
