WITH risks AS {{risk_sets}},
months AS (
    SELECT package_type, trial_duration_months, term_cadence,
           unnest(generate_series(0, max(duration)))::INT AS month_index
    FROM risks GROUP BY 1, 2, 3
),
points AS (
    SELECT months.*,
           sum(if(duration >= month_index, d + c, 0))::BIGINT AS at_risk,
           sum(if(duration = month_index, d, 0))::BIGINT AS churned,
           sum(if(duration = month_index, c, 0))::BIGINT AS censored,
           product(if(duration <= month_index, 1 - d / n, 1)) AS retention_curve_rate,
           sum(if(duration <= month_index, d / nullif(n * (n - d), 0), 0)) AS variance
    FROM months JOIN risks USING (package_type, trial_duration_months, term_cadence)
    GROUP BY ALL
)
SELECT * EXCLUDE (variance),
       nullif(retention_curve_rate, 0) * sqrt(variance) AS std_error,
       if(std_error IS NULL, NULL, greatest(retention_curve_rate - 1.96 * std_error, 0)) AS lower_bound,
       if(std_error IS NULL, NULL, least(retention_curve_rate + 1.96 * std_error, 1)) AS upper_bound
FROM points
