SELECT date_trunc('month', loaded_at)::DATE AS load_month, currency, count(*) AS ledger_rows, 0::BIGINT AS expired_rows,
       coalesce(sum(local_price) FILTER (transaction_status = 'completed'), 0)::DECIMAL(28, 2) AS completed_amount
FROM transaction_log
GROUP BY ALL
