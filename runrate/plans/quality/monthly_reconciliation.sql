-- What a first run stores. Each bill is laid out by itself over the months that it covers.
WITH months AS (
    SELECT year_month AS booking_month, user_count, relevant_cadence_months, summed_local_price::DOUBLE AS amount,
           user_count * summed_local_price::DECIMAL(19, 2) AS cash, unnest(range(relevant_cadence_months)) AS age
    FROM {{billed_users}} WHERE relevant_cadence_months IS NOT NULL
),
totals AS (
    SELECT booking_month, sum(cash) FILTER (age = 0)::DECIMAL(28, 2) AS billed_cash,
           sum(user_count * amount * if(amount < 0, (age = 0)::INT, 1 / relevant_cadence_months)) AS amortised_revenue,
           coalesce(sum(cash) FILTER (age = 0 AND amount >= 0), 0)::DECIMAL(28, 2) AS payment_cash,
           coalesce(sum(user_count * amount / relevant_cadence_months) FILTER (amount >= 0), 0) AS base_revenue
    FROM months GROUP BY booking_month
)
SELECT *, abs(billed_cash - amortised_revenue) <= 1e-8 + 1e-5 * abs(amortised_revenue)
          AND abs(payment_cash - base_revenue) <= 1e-8 + 1e-5 * abs(base_revenue) AS is_reconciled, 1 AS check_no
FROM totals
