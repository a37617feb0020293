SELECT batch_ms, click_ms, ip, user_id, ad_id, province, city FROM judged_log WHERE is_valid
