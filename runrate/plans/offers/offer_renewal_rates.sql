WITH entries AS (
    SELECT DISTINCT subscription_id, paid_at::DATE AS day, local_price
    FROM transaction_log
    WHERE transaction_status = 'completed' AND customer_type = 'Subscription' AND term_cadence = 'year'
      AND NOT coalesce(paid_at < subscription_trial_end_date, false)
),
bills AS (
    SELECT subscription_id, day, sum(local_price)::DECIMAL(18, 2) AS amount
    FROM entries WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL HAVING amount > 0
),
judged AS (
    SELECT *, EXISTS (SELECT 1 FROM bills AS later
                      WHERE later.subscription_id = bills.subscription_id
                        AND later.day - bills.day BETWEEN 337 AND 393) AS is_renewed
    FROM bills WHERE day <= DATE '2024-09-18'
)
SELECT year(day)::INT AS bill_year,
       if(amount IN (20.00, 25.00, 34.99, 40.99, 49.00, 74.99, 86.99), amount, NULL) AS offer_price,
       count(*) AS bills, count(*) FILTER (is_renewed) AS renewed, avg(is_renewed::INT) AS renewal_rate
FROM judged
GROUP BY 1, 2
