SELECT month_index, retention_curve_rate, piecewise_retention_rate
FROM {{retention_curves}}
WHERE package_type = 'DIGITAL Subscriber' AND trial_duration_months = 6 AND term_cadence = 'year'
