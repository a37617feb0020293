WITH totals AS (
    SELECT click_day, province, ad_id, batch_ms,
           count(*) OVER (PARTITION BY click_day, province, ad_id ORDER BY batch_ms) AS total
    FROM logged
), leaders AS (
    SELECT DISTINCT click_day, province, batch_ms,
           min({'behind': -total, 'ad_id': ad_id}) OVER (
               PARTITION BY click_day, province ORDER BY batch_ms) AS leader
    FROM totals
)
SELECT click_day, province, batch_ms, leader.ad_id AS ad_id, -leader.behind AS click_count,
       lag(leader.ad_id) OVER (PARTITION BY click_day, province ORDER BY batch_ms) AS previous_ad_id
FROM leaders
QUALIFY leader.ad_id IS DISTINCT FROM previous_ad_id
