WITH risks AS {{risk_sets}},
months AS (
    SELECT package_type, trial_duration_months, term_cadence,
           unnest(generate_series(0, max(duration) + {{tail_months}}))::INT AS month_index
    FROM risks GROUP BY 1, 2, 3 HAVING max(duration) >= 0
),
points AS (
    SELECT months.*, product(if(duration <= month_index, 1 - d / n, 1)) AS retention_curve_rate
    FROM months JOIN risks USING (package_type, trial_duration_months, term_cadence)
    GROUP BY ALL
)
SELECT *, retention_curve_rate / nullif(lag(retention_curve_rate) OVER curve, 0) AS piecewise_retention_rate
FROM points
WINDOW curve AS (PARTITION BY package_type, trial_duration_months, term_cadence ORDER BY month_index)
