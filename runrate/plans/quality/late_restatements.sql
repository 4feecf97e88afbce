WITH entries AS (
    SELECT date_trunc('month', year_month)::DATE AS month, currency, coalesce(local_price, 0) AS amount, loaded_at,
           loaded_at >= last_day(year_month) + 2 AS is_late
    FROM transaction_log WHERE transaction_status = 'completed' AND year_month IS NOT NULL
)
SELECT month AS year_month, currency, sum(if(is_late, 0, amount))::DECIMAL(28, 2) AS closed_amount,
       sum(if(is_late, amount, 0))::DECIMAL(28, 2) AS late_amount, sum(amount)::DECIMAL(28, 2) AS final_amount,
       count(*) FILTER (is_late) AS late_rows, max(loaded_at) AS last_loaded_at
FROM entries
GROUP BY 1, 2
