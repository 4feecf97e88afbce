SELECT {{term_key}}, count(DISTINCT subscription_id) AS subscriptions,
       concat(package_type, ',', term_cadence, ',', geo, ',', term_price, ',', trial_price, ',', trial_duration)
           AS segment_label,
       coalesce(TRY_CAST(regexp_extract(term_price, '\d+(\.\d+)?') AS DOUBLE), 0) AS term_price_value,
       coalesce(TRY_CAST(regexp_extract(trial_price, '\d+(\.\d+)?') AS DOUBLE), 0) AS trial_price_value,
       cadence_months AS term_cadence_months, {{currency_of_geo}} AS payment_currency,
       {{customer_type_of_package}} AS customer_type
FROM subscription_snapshots LEFT JOIN {{budget_cadences}} ON cadence = term_cadence
WHERE run_date = DATE '2025-10-17'
GROUP BY {{term_key}}, cadence_months
