SELECT *, row_number() OVER (ORDER BY forecasted_renewals DESC, geo, term_type, trial_cadence, term_cadence,
                                      trial_price, term_price) AS row_no
FROM (
    SELECT geo, term_type, trial_cadence, term_cadence, trial_price, term_price,
           sum(user_count)::BIGINT AS user_count,
           coalesce(sum(forecasted_renewals), 0)::DECIMAL(28, 2) AS forecasted_renewals
    FROM {{ratio_renewals}} GROUP BY ALL
)
