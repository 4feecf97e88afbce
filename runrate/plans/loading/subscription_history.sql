WITH dates AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS date_no,
           lead(run_date) OVER (ORDER BY run_date) AS next_date
    FROM subscription_snapshots GROUP BY run_date
),
states AS (
    SELECT DISTINCT subscription_id, run_date,
           struct_pack(status := lower(trim(status, ' ')), geo, term_id, user_access_expiration_date,
                       subscription_grace_period_start_date) AS tracked
    FROM subscription_snapshots
),
stretches AS (
    SELECT *, date_no - row_number() OVER (PARTITION BY subscription_id, tracked ORDER BY run_date) AS stretch
    FROM states JOIN dates USING (run_date)
),
versions AS (
    SELECT subscription_id, tracked, min(run_date) AS valid_from, arg_max_null(next_date, run_date) AS valid_to
    FROM stretches GROUP BY subscription_id, tracked, stretch
)
SELECT subscription_id, row_number() OVER (PARTITION BY subscription_id ORDER BY valid_from)::INT AS version_no,
       valid_from, valid_to, tracked.*
FROM versions
