WITH occupied AS (
    SELECT user_id, ad_id, floor(click_ms / 5000) AS slot,
           count(*) OVER (PARTITION BY user_id) AS slots
    FROM logged
    GROUP BY user_id, ad_id, slot
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_slots,
       a.slots AS slots_a, b.slots AS slots_b
FROM occupied AS a JOIN occupied AS b USING (ad_id, slot)
WHERE a.user_id < b.user_id
GROUP BY ALL
HAVING count(*) >= 5
