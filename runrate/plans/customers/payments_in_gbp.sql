WITH quotes AS {{daily_quotes}}
SELECT user_id, subscription_id, paid_at, currency, local_price, daily.quote_date,
       daily.gbp_conversion AS day_rate, monthly.gbp_conversion AS month_rate,
       local_price * day_rate AS gbp_at_day_rate, local_price * month_rate AS gbp_at_month_rate
FROM transaction_log
ASOF LEFT JOIN quotes AS daily ON currency = daily.currency_code AND paid_at::DATE >= daily.quote_date
ASOF LEFT JOIN quotes AS monthly
            ON currency = monthly.currency_code AND date_trunc('month', paid_at)::DATE >= monthly.quote_date
WHERE transaction_status = 'completed' AND paid_at IS NOT NULL
