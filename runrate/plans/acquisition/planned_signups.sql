WITH figures AS (
    SELECT plan_month, signups FROM {{channel_signups}}
    UNION ALL
    SELECT date_trunc('month', plan_month)::DATE, if(isfinite(new_subscribers), new_subscribers, 0)
    FROM {{uplift}} WHERE {{use_uplift}} AND plan_month IS NOT NULL
),
totals AS (SELECT plan_month, coalesce(sum(signups), 0) AS total_signups FROM figures GROUP BY 1),
allocated AS (SELECT *, unnest((SELECT list(totals) FROM totals), recursive := true) FROM {{term_mix}})
SELECT plan_month, {{term_key}}, total_signups, signup_share,
       if(geo = 'EUR' AND term_cadence = 'month' AND term_price = '{{unplanned_price}}',
          0, total_signups * signup_share) AS planned_users
FROM allocated
