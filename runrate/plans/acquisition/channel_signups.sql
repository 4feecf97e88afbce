WITH rates AS (
    SELECT max(cvr) FILTER (channel = 'article_gate') AS gate, max(cvr) FILTER (channel = 'promo') AS promo
    FROM {{cvr}} WHERE isfinite(cvr)
),
shares AS (SELECT channel, max(percentage) AS percentage FROM {{share}} WHERE isfinite(percentage) GROUP BY 1),
planned AS (
    SELECT date_trunc('month', plan_month)::DATE AS plan_month,
           sum(article_views) * (SELECT gate FROM rates) / 100 AS gate,
           sum(promo_views) * (SELECT promo FROM rates) / 100 AS promo
    FROM {{traffic}} AS t WHERE t.plan_month > DATE '2025-12-01' GROUP BY 1
),
derived AS (
    SELECT make_date(2026, month, 1) AS plan_month, unnest(['Navigation', 'Direct']) AS channel
    FROM generate_series(1, 12) AS months (month)
)
SELECT plan_month, 'article_gate' AS channel, gate AS signups FROM planned
UNION ALL
SELECT plan_month, 'promo', promo FROM planned
UNION ALL
SELECT plan_month, channel,
       gate * percentage / nullif((SELECT s.percentage FROM shares AS s WHERE s.channel = 'article_gate'), 0)
FROM derived LEFT JOIN planned USING (plan_month) LEFT JOIN shares USING (channel)
