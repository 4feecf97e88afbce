WITH RECURSIVE totals AS {{refund_totals}},
paths (geo, step, series) AS (
    SELECT geo, 0, list(refund_amount::DOUBLE ORDER BY yearmonth) FROM totals WHERE geo IS NOT NULL GROUP BY geo
    UNION ALL
    SELECT geo, step + 1, list_append(series, list_avg(list_reverse(series)[:6])) FROM paths WHERE step < 27
),
months AS (
    SELECT geo, yearmonth, 'actuals' AS row_kind, refund_amount::DOUBLE AS refund_amount FROM totals
    UNION ALL
    SELECT geo, ((SELECT max(yearmonth) FROM totals) + to_months(step))::DATE, 'forecast', series[-1]
    FROM paths WHERE step > 0
)
SELECT months.*, gbp_conversion, refund_amount * gbp_conversion AS gbp_amortised_revenue
FROM months LEFT JOIN {{fx_daily_rates}} ON currency_code = {{currency_of_geo}} AND rate_date = yearmonth
