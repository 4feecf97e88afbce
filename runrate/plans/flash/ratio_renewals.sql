WITH counts AS (
    SELECT geo, trial_cadence, trial_price, term_cadence, term_price, term_type,
           date_trunc('month', next_billing_date)::DATE AS renewal_month, month_index, count(user_id) AS user_count
    FROM {{due_subscriptions}} GROUP BY ALL
),
rated AS (
    SELECT due.*, regexp_replace(term_price, '[^0-9.,-]', '', 'g') AS price,
           max(rate) FILTER (point = due.month_index) AS now,
           max(rate) FILTER (point = due.month_index::BIGINT + 1) AS next
    FROM (SELECT * FROM counts WHERE COLUMNS(*) IS NOT NULL) AS due
    LEFT JOIN external_curves AS curves (point, curve_geo, cadence, curve_type, rate)
           ON curve_geo = geo AND cadence = term_cadence AND curve_type = term_type AND isfinite(rate)
    GROUP BY ALL
)
SELECT * EXCLUDE (price, now, next),
       if(regexp_full_match(price, '-?(\d+\.?\d{0,2}|\.\d{1,2})'), TRY_CAST(price AS DECIMAL(18, 2)), NULL)
           AS local_price,
       round_even(user_count * next / nullif(now, 0), 2)::DECIMAL(18, 2) AS forecasted_renewals
FROM rated
