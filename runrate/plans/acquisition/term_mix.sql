SELECT {{term_key}}, sum(total_cohort_users)::BIGINT AS recent_signups,
       sum(total_cohort_users) / sum(sum(total_cohort_users)) OVER () AS signup_share
FROM {{term_signups}}
WHERE signup_cohort >= DATE '2025-04-01' AND geo IS NOT NULL AND trial_duration IS NOT NULL
  AND (package_type = 'DIGITAL Subscriber' AND term_cadence IN ('month', 'year')
       AND term_price IN ('GBP4.00', 'EUR4.00', 'GBP11.00', 'EUR11.00', 'GBP99.00', 'EUR99.00')
       AND trial_price IN ('GBP1.00', 'EUR1.00') AND trial_duration = '6 month'
    OR package_type IN ('Consent Or Pay Only Subscriber', 'Student Subscription') AND term_cadence = 'month'
       AND term_price IN ('GBP1.00', 'EUR1.00', 'GBP4.00', 'EUR4.00') AND trial_price = 'No trial')
GROUP BY {{term_key}}
