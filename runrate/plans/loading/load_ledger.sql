SELECT CASE WHEN paid_at IS NULL THEN 'no_date'
            WHEN paid_at >= DATE '2025-10-18' THEN 'future_date'
            WHEN local_price IS NULL THEN 'no_amount'
            WHEN coalesce(currency, '') NOT IN ('GBP', 'EUR', 'USD') THEN 'bad_currency'
            WHEN tax_type = 'refund' AND local_price > 0
              OR tax_type IS DISTINCT FROM 'refund' AND local_price < 0 THEN 'bad_sign'
            ELSE 'accepted' END AS verdict,
       date_trunc('month', paid_at)::DATE AS paid_month, currency, count(*) AS row_count,
       sum(local_price)::DECIMAL(28, 2) AS total_local_price
FROM transaction_log
GROUP BY 1, 2, 3
