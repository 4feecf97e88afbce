WITH snapshots AS (SELECT DISTINCT * FROM subscription_snapshots),
outcomes AS (
    SELECT past.run_date, past.term_cadence,
           CASE WHEN latest.status IS NULL THEN 'unresolved'
                WHEN lower(latest.status) = 'payment failure'
                 AND latest.subscription_grace_period_start_date = past.subscription_grace_period_start_date
                THEN 'lost'
                ELSE 'recovered' END AS outcome
    FROM snapshots AS past
    LEFT JOIN snapshots AS latest
           ON latest.subscription_id = past.subscription_id AND latest.run_date = DATE '2025-10-17'
    WHERE DATE '2025-10-17' - past.run_date > 28 AND lower(past.status) = 'active'
      AND past.subscription_grace_period_start_date IS NOT NULL AND past.customer_type NOT IN ('Test', 'Membership')
)
SELECT run_date, term_cadence, count(*) AS in_grace,
       count(*) FILTER (outcome = 'lost') AS lost,
       count(*) FILTER (outcome = 'recovered') AS recovered,
       count(*) FILTER (outcome = 'unresolved') AS unresolved,
       lost / nullif(lost + recovered, 0) AS loss_rate
FROM outcomes
GROUP BY run_date, term_cadence
