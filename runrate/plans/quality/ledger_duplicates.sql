WITH copies AS (
    SELECT * EXCLUDE (loaded_at, paid_at), paid_at::DATE AS day, count(*) AS n, sum(local_price) AS amount
    FROM transaction_log WHERE transaction_status = 'completed' AND paid_at IS NOT NULL GROUP BY ALL
)
SELECT date_trunc('month', day)::DATE AS paid_month, currency, sum(n)::BIGINT AS ledger_rows,
       (sum(n) - count(*))::BIGINT AS surplus_rows,
       coalesce(sum(amount - local_price), 0)::DECIMAL(28, 2) AS surplus_amount, max(n) AS most_copies
FROM copies
GROUP BY ALL
