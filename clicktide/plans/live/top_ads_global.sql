SELECT row_number() OVER (ORDER BY count(*) DESC, click_day, province, ad_id)::INTEGER
           AS overall_rank,
       click_day, province, ad_id, count(*) AS click_count
FROM logged
GROUP BY click_day, province, ad_id
QUALIFY overall_rank <= 5
