WITH stored AS (
    SELECT *, count(*) AS copies,
           regexp_full_match(term_price_value, ' *[+-]?(\d+\.?\d*|\.\d+) *') AS term_is_number,
           regexp_full_match(trial_price_value, ' *[+-]?(\d+\.?\d*|\.\d+) *') AS trial_is_number
    FROM subscription_snapshots GROUP BY ALL
)
SELECT run_date, sum(copies)::BIGINT AS source_rows, count(*) AS subscriptions,
       count(*) FILTER (NOT term_is_number OR NOT trial_is_number) AS unreadable_prices,
       sum(if(term_is_number, TRY_CAST(term_price_value AS DOUBLE), 0)) AS total_term_price_value
FROM stored
GROUP BY run_date
