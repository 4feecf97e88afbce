-- Per curve and observed duration: those who churned, were censored, and lasted at least that long.
SELECT package_type, trial_duration_months, term_cadence, duration,
       sum(churned)::BIGINT AS d, sum(1 - churned)::BIGINT AS c,
       sum(count(*)) OVER (PARTITION BY package_type, trial_duration_months, term_cadence
                           ORDER BY duration DESC)::BIGINT AS n
FROM {{survival_observations}}
WHERE term_cadence IS NOT NULL
GROUP BY package_type, trial_duration_months, term_cadence, duration
