WITH states AS (
    SELECT DISTINCT subscription_id, run_date,
           CASE WHEN status IS NULL THEN 'unknown'
                WHEN lower(trim(status, ' ')) = 'active' AND subscription_grace_period_start_date IS NOT NULL
                THEN 'grace'
                ELSE lower(trim(status, ' ')) END AS state
    FROM subscription_snapshots
)
SELECT subscription_id, run_date, lag(state) OVER history AS old_state, state AS new_state,
       lag(run_date) OVER history AS previous_run_date
FROM states
WINDOW history AS (PARTITION BY subscription_id ORDER BY run_date)
QUALIFY old_state IS DISTINCT FROM new_state
