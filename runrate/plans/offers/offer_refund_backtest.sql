WITH RECURSIVE cutoffs AS (
    SELECT unnest(generate_series(DATE '2024-09-01', DATE '2025-09-01', INTERVAL 1 MONTH))::DATE AS cutoff
),
known_offers AS (
    SELECT cutoff, geo, struct_pack(package_type, monthly_amount_paid) AS offer,
           map(list(date_diff('month', DATE '2024-01-01', transaction_month)), list(number_of_offers)) AS counts
    FROM {{offer_counts}} JOIN cutoffs ON transaction_month <= cutoff
    WHERE term_cadence = 'year' AND geo IS NOT NULL AND package_type IS NOT NULL GROUP BY 1, 2, 3
),
offer_paths (cutoff, geo, offer, series) AS (
    SELECT cutoff, geo, offer,
           [coalesce(counts[month], 0) FOR month IN range(date_diff('month', DATE '2023-12-01', cutoff))]
    FROM known_offers
    UNION ALL
    SELECT cutoff, geo, offer, list_append(series, round(list_avg(series[-5:]))::BIGINT)
    FROM offer_paths WHERE len(series) < 21
),
known_refunds AS (SELECT * FROM {{refund_totals}} JOIN cutoffs ON yearmonth <= cutoff),
refund_paths (cutoff, geo, step, series) AS (
    SELECT cutoff, geo, 0, list(refund_amount::DOUBLE ORDER BY yearmonth) FROM known_refunds GROUP BY cutoff, geo
    UNION ALL
    SELECT cutoff, geo, step + 1, list_append(series, list_avg(list_reverse(series)[:6]))
    FROM refund_paths WHERE step < 27 AND cutoff < DATE '2025-09-01'
),
amounts AS (
    SELECT 'offers' AS forecast_name, cutoff, geo, offer, (DATE '2023-12-01' + to_months(i::INT))::DATE AS month,
           list_sum(series[greatest(i - 11, 1):i]) * offer.monthly_amount_paid::DOUBLE / 12 AS amount
    FROM (SELECT *, unnest(generate_series(1, 21)) AS i FROM offer_paths WHERE len(series) = 21)
    UNION ALL
    SELECT 'refunds', cutoff, geo, NULL, yearmonth, refund_amount::DOUBLE FROM known_refunds
    UNION ALL
    SELECT 'refunds', cutoff, geo, NULL, (last_month + to_months(step))::DATE, series[-1]
    FROM refund_paths JOIN (SELECT cutoff, max(yearmonth) AS last_month FROM known_refunds GROUP BY 1) USING (cutoff)
    WHERE step > 0
),
compared AS (
    SELECT forecast_name, tested.cutoff AS cutoff_month, geo, offer, month AS calendar_month,
           coalesce(sum(amount) FILTER (amounts.cutoff = tested.cutoff), 0) AS forecast,
           coalesce(sum(amount) FILTER (amounts.cutoff <> tested.cutoff), 0) AS actual
    FROM amounts JOIN cutoffs AS tested ON amounts.cutoff IN (tested.cutoff, DATE '2025-09-01')
    WHERE geo IS NOT NULL AND month > tested.cutoff AND month <= DATE '2025-09-01' GROUP BY ALL
)
SELECT forecast_name, cutoff_month, geo, calendar_month,
       date_diff('month', cutoff_month, calendar_month)::INT AS months_ahead,
       sum(forecast) AS forecast_amount, sum(actual) AS actual_amount, sum(abs(forecast - actual)) AS absolute_error
FROM compared
GROUP BY ALL
