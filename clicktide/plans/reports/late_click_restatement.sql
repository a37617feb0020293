SELECT click_day, province, ad_id,
       count(*) FILTER (epoch_ms(arrived_ms) < click_day::DATE + 1) AS count_at_close,
       count(*) AS final_count, max(arrived_ms) AS last_arrived_ms
FROM logged
GROUP BY click_day, province, ad_id
HAVING final_count > count_at_close
