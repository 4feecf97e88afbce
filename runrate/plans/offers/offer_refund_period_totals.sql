WITH months AS (
    SELECT geo, transaction_month AS month, number_of_offers, gbp_amortised_revenue AS earned, 0 AS refunded
    FROM {{offer_forecast}}
    UNION ALL
    SELECT geo, yearmonth, 0, 0, gbp_amortised_revenue FROM {{refund_forecast}} WHERE yearmonth >= DATE '2025-01-01'
)
SELECT period_label, geo, sum(number_of_offers)::BIGINT AS offers, coalesce(sum(earned), 0) AS offer_gbp,
       coalesce(sum(refunded), 0) AS refund_gbp
FROM (SELECT *, unnest([strftime(month, '%Y-%m'), strftime(month, '%Y'), 'all']) AS period_label FROM months)
GROUP BY period_label, ROLLUP (geo)
HAVING geo IS NOT NULL OR grouping(geo) = 1
