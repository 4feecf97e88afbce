WITH RECURSIVE known AS (
    SELECT struct_pack(geo, term_cadence, package_type, customer_type, monthly_amount_paid) AS offer,
           map(list(date_diff('month', DATE '2024-01-01', transaction_month)), list(number_of_offers)) AS counts
    FROM {{offer_counts}}
    WHERE term_cadence = 'year' AND geo IS NOT NULL AND package_type IS NOT NULL GROUP BY 1
),
paths (offer, series) AS (
    SELECT offer, [coalesce(counts[month], 0) FOR month IN range(21)] FROM known
    UNION ALL
    SELECT offer, list_append(series, round(list_avg(series[-5:]))::BIGINT) FROM paths WHERE len(series) < 48
),
months AS (
    SELECT offer.*, (DATE '2024-01-01' + to_months(i::INT - 1))::DATE AS transaction_month,
           if(i <= 21, 'actuals', 'forecast') AS row_kind, series[i] AS number_of_offers,
           list_sum(series[i - 11:i])::BIGINT AS user_base
    FROM (SELECT *, unnest(generate_series(13, 48)) AS i FROM paths WHERE len(series) = 48)
)
SELECT months.*, user_base * monthly_amount_paid::DOUBLE / 12 AS amortised_revenue, gbp_conversion,
       amortised_revenue * gbp_conversion AS gbp_amortised_revenue
FROM months LEFT JOIN {{fx_daily_rates}} ON currency_code = {{currency_of_geo}} AND rate_date = transaction_month
