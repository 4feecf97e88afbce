WITH days AS (
    SELECT currency_code,
           unnest(generate_series(DATE '2015-01-01', DATE '2027-12-01', INTERVAL 1 DAY))::DATE AS rate_date
    FROM fx_rates WHERE currency_code IS NOT NULL AND quote_date <= DATE '2025-10-17' GROUP BY currency_code
),
quotes AS (SELECT * FROM {{daily_quotes}} WHERE quote_date BETWEEN DATE '2015-01-01' AND DATE '2025-10-17')
SELECT days.*, gbp_conversion
FROM days ASOF LEFT JOIN quotes ON days.currency_code = quotes.currency_code AND rate_date >= quote_date
