SELECT click_day, province, ad_id, count(*) AS click_count,
       count(*) / sum(count(*)) OVER (PARTITION BY click_day, province) AS click_share
FROM unlisted_log
GROUP BY click_day, province, ad_id
