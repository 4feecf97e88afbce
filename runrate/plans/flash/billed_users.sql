WITH counts AS (
    SELECT * EXCLUDE (user_id, year_month), year_month, count(*) AS user_count,
           if(flash_tenure = 'trialist', trial_cadence, term_cadence) AS relevant_cadence
    FROM {{net_user_billing}} GROUP BY ALL
)
SELECT counts.*, relevant_cadence_months,
       summed_local_price::DOUBLE / if(summed_local_price < 0, 1, relevant_cadence_months)
           AS amortised_summed_local_price
FROM counts LEFT JOIN {{flash_cadences}} ON cadence = relevant_cadence
