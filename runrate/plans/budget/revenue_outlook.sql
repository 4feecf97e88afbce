WITH streams AS (
    SELECT geo, calendar_month, 's' AS stream, converted_predicted_amortised_revenue AS gbp FROM {{budget_forecast}}
    UNION ALL SELECT geo, transaction_month, 'o', gbp_amortised_revenue FROM {{offer_forecast}}
    UNION ALL SELECT geo, yearmonth, 'r', gbp_amortised_revenue FROM {{refund_forecast}}
)
SELECT geo, calendar_month,
       if(bool_or(stream = 's'), sum(gbp) FILTER (stream = 's'), 0) AS subscription_gbp,
       if(bool_or(stream = 'o'), sum(gbp) FILTER (stream = 'o'), 0) AS offer_gbp,
       if(bool_or(stream = 'r'), sum(gbp) FILTER (stream = 'r'), 0) AS refund_gbp
FROM streams
WHERE calendar_month BETWEEN DATE '2025-01-01' AND DATE '2027-12-01'
GROUP BY 1, 2
