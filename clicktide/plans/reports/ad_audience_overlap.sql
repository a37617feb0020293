WITH audience AS (
    SELECT ad_id, user_id, count(*) OVER (PARTITION BY ad_id) AS users
    FROM unlisted_log
    GROUP BY ad_id, user_id
)
SELECT a.ad_id,
       row_number() OVER (PARTITION BY a.ad_id ORDER BY count(*) DESC, b.ad_id)::INTEGER
           AS overlap_rank,
       b.ad_id AS other_ad_id, count(*) AS shared_users,
       count(*) / (a.users + b.users - count(*)) AS jaccard
FROM audience AS a JOIN audience AS b ON a.user_id = b.user_id AND a.ad_id <> b.ad_id
GROUP BY a.ad_id, b.ad_id, a.users, b.users
QUALIFY overlap_rank <= 5
