SELECT 'offers' AS report_name, count(*) AS row_count, min(transaction_month) AS first_month,
       max(transaction_month) AS last_month, coalesce(sum(gbp_amortised_revenue), 0) AS control_total
FROM {{offer_forecast}}
UNION ALL
SELECT 'refunds', count(*), min(yearmonth), max(yearmonth), coalesce(sum(gbp_amortised_revenue), 0)
FROM {{refund_forecast}}
UNION ALL
SELECT 'standard', count(*), min(calendar_month), max(calendar_month),
       coalesce(sum(converted_predicted_amortised_revenue), 0)
FROM {{cohort_revenue}} WHERE calendar_month >= DATE '2025-01-01'
UNION ALL
SELECT 'acquisition', count(*), min(calendar_month), max(calendar_month), coalesce(sum(active_users), 0)
FROM {{acquisition_plan}} WHERE month_index = 0
