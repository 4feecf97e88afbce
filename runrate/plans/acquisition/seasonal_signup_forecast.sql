WITH series AS (
    SELECT geo, package_type, signup_cohort, total_cohort_users, unnest(range(48)) AS t
    FROM {{term_signups}} WHERE signup_cohort >= DATE '2021-10-01'
),
points AS (
    SELECT geo, package_type, t, t - avg(t) OVER (PARTITION BY geo, package_type, t % 12) AS centred,
           ln(1 + sum(if(signup_cohort = DATE '2021-10-01' + to_months(t::INT), total_cohort_users, 0))) AS y
    FROM series GROUP BY geo, package_type, t
),
fitted AS (
    SELECT *, regr_slope(y, centred) OVER (PARTITION BY geo, package_type) AS slope,
           avg(y) OVER (PARTITION BY geo, package_type, t % 12) AS level
    FROM points
)
SELECT geo, package_type, (DATE '2025-10-01' + to_months(t::INT))::DATE AS signup_cohort,
       greatest(exp(level + slope * (centred + 48)) - 1, 0) AS signups, exp(slope) AS monthly_growth_factor
FROM fitted
WHERE t < 27
