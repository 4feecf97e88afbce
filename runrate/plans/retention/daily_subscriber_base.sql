WITH subscriptions AS (
    SELECT DISTINCT * FROM {{survival_observations}} WHERE NOT coalesce(adjusted_expiry <= start_date, false)
),
days AS (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2025-10-17', INTERVAL 1 DAY))::DATE AS base_date, *
         FROM subscriptions)
SELECT package_type, geo, base_date,
       count(*) FILTER (start_date = base_date) AS started,
       count(*) FILTER (adjusted_expiry = base_date) AS ended,
       count(*) FILTER (start_date <= base_date AND coalesce(base_date < adjusted_expiry, true))
           AS active_subscriptions
FROM days
GROUP BY ALL
