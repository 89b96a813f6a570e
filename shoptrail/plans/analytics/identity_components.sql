WITH RECURSIVE sightings AS (SELECT DISTINCT user_id, session_id FROM bronze_events WHERE user_id <> ''),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other_id
    FROM sightings a JOIN sightings b ON a.session_id = b.session_id AND a.session_id <> ''
),
reached (user_id, source_id) AS (
    SELECT user_id, user_id FROM sightings
    UNION
    SELECT other_id, source_id FROM reached JOIN links USING (user_id) WHERE source_id < other_id
)
SELECT user_id, min(source_id) AS identity_id,
    count(*) OVER (PARTITION BY min(source_id)) AS group_size
FROM reached
GROUP BY user_id
