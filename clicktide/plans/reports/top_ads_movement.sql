WITH ranked AS (
    SELECT click_day::DATE AS on_date, province, ad_id, count(*) AS click_count,
           row_number() OVER (
               PARTITION BY click_day, province ORDER BY count(*) DESC, ad_id)::INTEGER AS ad_rank
    FROM unlisted_log
    GROUP BY click_day, province, ad_id
), top AS (
    SELECT *, on_date - row_number() OVER (PARTITION BY province, ad_id ORDER BY on_date)::INTEGER
                  AS streak
    FROM ranked
    WHERE ad_rank <= 5
), yesterday AS (
    SELECT on_date + 1 AS on_date, province, ad_id, ad_rank AS previous_rank FROM ranked
)
SELECT on_date::VARCHAR AS click_day, province, ad_rank, ad_id, click_count, previous_rank,
       row_number() OVER (PARTITION BY province, ad_id, streak ORDER BY on_date)::INTEGER
           AS streak_days
FROM top LEFT JOIN yesterday USING (on_date, province, ad_id)
