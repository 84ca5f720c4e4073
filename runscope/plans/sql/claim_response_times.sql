-- Per channel and week of posting: cards, claimed cards and median minutes to claim.
WITH acts AS (
    SELECT * FROM responses WHERE action IN ('claim', 'decline')
), claims AS (
    SELECT message_id, min({'at': responded_at, 'u': user_id}) AS c FROM acts WHERE action = 'claim' GROUP BY 1
), summary AS (
    SELECT m.message_id, c.c.u AS claimed_by, c.c.at AS claimed_at,
           (SELECT count(DISTINCT d.user_id) FROM acts d
             WHERE d.message_id = m.message_id AND d.action = 'decline' AND (c.c IS NULL OR d.responded_at <= c.c.at)) AS declined_count
    FROM (SELECT DISTINCT message_id FROM acts) m LEFT JOIN claims c ON c.message_id = m.message_id
)
SELECT c.channel, CAST(date_trunc('week', c.posted_at) AS DATE) AS week, count(*) AS cards, count(s.claimed_at) AS claimed,
       quantile_cont(date_diff('microsecond', c.posted_at, s.claimed_at) / 60000000.0, 0.5) AS median_minutes
FROM chat_messages c LEFT JOIN summary s ON s.message_id = c.message_id
GROUP BY 1, 2
