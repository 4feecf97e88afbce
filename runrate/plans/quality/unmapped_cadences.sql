SELECT relevant_cadence, currency, sum(user_count)::BIGINT AS user_months,
       sum(user_count * summed_local_price::DECIMAL(19, 2))::DECIMAL(28, 2) AS billed_cash,
       min(year_month) AS first_month, max(year_month) AS last_month
FROM {{billed_users}}
WHERE relevant_cadence_months IS NULL
GROUP BY ALL
