SELECT *,
       if(package_type = 'DIGITAL Subscriber' AND term_cadence IN ('month', 'year')
          AND term_price IN ('GBP11.00', 'EUR11.00', 'GBP99.00', 'EUR99.00')
          AND trial_price IN ('GBP1.00', 'EUR1.00') AND trial_duration = '6 month',
          'trialist', 'non-trialist') AS trial_status
FROM (SELECT term.*, signup_cohort, signups FROM {{trend_paths}} WHERE cutoff_month = DATE '2025-09-01')
