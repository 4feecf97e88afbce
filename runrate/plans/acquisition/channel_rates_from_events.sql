WITH seen AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL),
impressions AS (
    SELECT user_id, ts, if(event_type = 'view', 'article_gate', 'promo') AS channel
    FROM seen WHERE event_type IN ('view', 'click')
),
credited AS (
    SELECT coalesce((SELECT i.channel FROM impressions AS i
                     WHERE i.user_id = s.user_id AND i.ts BETWEEN s.ts - INTERVAL 24 HOURS AND s.ts
                     ORDER BY i.ts DESC, i.channel LIMIT 1), 'Direct') AS channel
    FROM seen AS s WHERE event_type = 'signup'
),
counts AS (
    SELECT name AS channel,
           (SELECT count(*) FROM impressions WHERE impressions.channel = name) AS impressions,
           (SELECT count(*) FROM credited WHERE credited.channel = name) AS signups
    FROM (VALUES ('article_gate'), ('promo'), ('Direct')) AS channels (name)
)
SELECT *, 100 * signups / nullif(impressions, 0) AS cvr,
       100 * signups / nullif(sum(signups) OVER (), 0) AS percentage
FROM counts
