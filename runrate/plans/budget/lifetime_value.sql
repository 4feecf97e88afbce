WITH months AS (
    SELECT revenue.*,
           product(if(month_index = 0, 1, coalesce(piecewise_retention_rate, 1)))
               OVER (PARTITION BY {{term_key}} ORDER BY month_index) AS weight
    FROM {{cohort_revenue}} AS revenue
    LEFT JOIN {{retention_curves}} USING (package_type, trial_duration_months, term_cadence, month_index)
    WHERE signup_cohort = DATE '2025-10-01'
)
SELECT {{term_key}}, sum(weight) AS expected_months, max(weight) FILTER (month_index = 26) AS retained_share,
       if(count(amortised_paying_amount) = 27, sum(weight * amortised_paying_amount * gbp_conversion), NULL)
           AS gbp_value
FROM months
GROUP BY ALL
