SELECT click_day, province,
       row_number() OVER (PARTITION BY click_day, province ORDER BY count(*) DESC, ad_id)::INTEGER
           AS ad_rank,
       ad_id, count(*) AS click_count
FROM unlisted_log ANTI JOIN flagged_users USING (user_id)
GROUP BY click_day, province, ad_id
QUALIFY ad_rank <= 5
