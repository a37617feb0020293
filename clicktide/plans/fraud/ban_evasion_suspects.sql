WITH tainted AS (
    SELECT DISTINCT ip, ad_id, true AS is_tainted
    FROM logged SEMI JOIN user_blacklist USING (user_id)
)
SELECT user_id, count(DISTINCT (ip, ad_id)) FILTER (is_tainted) AS tainted_pairs,
       count(is_tainted) AS tainted_clicks, count(*) AS total_clicks
FROM unlisted_log LEFT JOIN tainted USING (ip, ad_id)
GROUP BY user_id
HAVING tainted_clicks > 0
