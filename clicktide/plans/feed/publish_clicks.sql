SELECT concat_ws(chr(9), click_ms, ip, user_id, ad_id, province, city) AS payload
FROM logged
WHERE regexp_full_match(payload, '[0-9]{1,13}(\t[^\t\r\n]+){5}')
  AND NOT regexp_matches(ip || user_id || ad_id || province || city, '\t')
