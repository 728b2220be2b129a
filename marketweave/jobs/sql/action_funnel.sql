WITH likes AS (
    SELECT user_id, product_id, min(event_time) AS liked_at
    FROM history JOIN touches USING (user_id, product_id)
    WHERE action_type = 'AIME' AND event_time IS NOT NULL GROUP BY ALL),
intents AS (
    SELECT user_id, product_id, min(event_time) AS intended_at
    FROM history JOIN likes USING (user_id, product_id)
    WHERE action_type = 'VOUT' AND event_time >= liked_at GROUP BY ALL),
purchases AS (
    SELECT user_id, product_id, min(event_time) AS bought_at
    FROM history JOIN intents USING (user_id, product_id)
    WHERE action_type = 'ACHAT' AND event_time >= intended_at GROUP BY ALL)
SELECT product_cat, count(*) AS liked, count(intended_at) AS intended, count(bought_at) AS bought,
    count(bought_at) / count(*) AS "conversion"
FROM likes
LEFT JOIN intents USING (user_id, product_id)
LEFT JOIN purchases USING (user_id, product_id)
LEFT JOIN listings USING (product_id)
GROUP BY product_cat
