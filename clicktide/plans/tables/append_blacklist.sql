SELECT user_id, false AS is_new FROM user_blacklist
UNION ALL
SELECT user_id, true FROM flagged_users ANTI JOIN user_blacklist USING (user_id)
