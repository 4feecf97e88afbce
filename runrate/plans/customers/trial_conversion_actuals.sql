SELECT date_trunc('month', subscription_trial_end_date)::DATE AS trial_end_month, package_type, term_cadence,
       trial_duration, geo, count(*) AS trials, sum(converted)::BIGINT AS conversions,
       avg(converted) AS conversion_rate
FROM {{trial_outcomes}}
WHERE converted IS NOT NULL
GROUP BY ALL
