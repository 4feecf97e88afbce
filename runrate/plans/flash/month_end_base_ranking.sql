SELECT *, row_number() OVER (ORDER BY forecasted_user_base DESC, geo, is_donation, trial_price, trial_cadence,
                                      term_price, term_cadence, flash_tenure) AS row_no
FROM (
    SELECT geo, term_type IN ('Recurring Donations', 'Single Donation') AS is_donation, trial_price, trial_cadence,
           term_price, term_cadence, flash_tenure, sum(forecasted_user_base)::DECIMAL(28, 2) AS forecasted_user_base
    FROM {{month_end_lines}} GROUP BY ALL
)
