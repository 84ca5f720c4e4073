-- Status cards without a claim up to half an hour after posting, with the people who had declined by then.
WITH cards AS (
    SELECT message_id, channel, posted_at, posted_at + INTERVAL 30 MINUTE AS until
    FROM chat_messages
    WHERE json_valid(payload)
      AND len(list_filter(json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.blocks[*].fields'), lambda f: json_array_length(f) > 0)) > 0
)
SELECT message_id, channel, posted_at,
       (SELECT count(DISTINCT user_id) FROM responses r
        WHERE r.message_id = c.message_id AND r.action = 'decline' AND r.responded_at <= c.until) AS declined_count
FROM cards c
WHERE NOT EXISTS (
    SELECT 1 FROM responses r WHERE r.message_id = c.message_id AND r.action = 'claim' AND r.responded_at <= c.until
)
