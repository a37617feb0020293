SELECT floor(epoch_us(clicked_at) / 1000)::BIGINT AS click_ms, ip, user_id, ad_id, province, city,
       floor(epoch_us(arrived_at) / 1000)::BIGINT AS arrived_ms
FROM click_log ANTI JOIN user_blacklist USING (user_id)
