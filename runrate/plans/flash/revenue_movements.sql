WITH parts AS (
    SELECT user_id, currency, (year_month + to_months(unnest(range(relevant_cadence_months))::INT))::DATE AS month,
           ((summed_local_price * 200)::BIGINT + relevant_cadence_months) // (2 * relevant_cadence_months) AS cents
    FROM {{net_user_billing}}
    JOIN {{flash_cadences}} ON cadence = if(flash_tenure = 'trialist', trial_cadence, term_cadence)
    WHERE summed_local_price > 0
),
pairs AS (
    SELECT user_id, currency, month, sum(now) AS now, sum(before) AS before,
           month = min(month) OVER (PARTITION BY user_id, currency) AS is_first
    FROM (SELECT user_id, currency, month, cents AS now, 0 AS before FROM parts WHERE cents > 0
          UNION ALL
          SELECT user_id, currency, (month + INTERVAL 1 MONTH)::DATE, 0, cents FROM parts WHERE cents > 0)
    GROUP BY user_id, currency, month
)
SELECT currency, month AS year_month,
       CASE WHEN is_first THEN 'new' WHEN before = 0 THEN 'returned' WHEN now = 0 THEN 'lapsed'
            WHEN now > before THEN 'up' WHEN now < before THEN 'down' ELSE 'flat' END AS movement,
       count(*) AS user_count, (sum(now - before)::BIGINT * 0.01)::DECIMAL(28, 2) AS revenue_change
FROM pairs
WHERE month <= DATE '2025-09-01'
GROUP BY 1, 2, 3
