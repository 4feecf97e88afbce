-- The highest finite quote per currency and day.
SELECT currency_code, quote_date, max(gbp_conversion) AS gbp_conversion
FROM fx_rates
WHERE isfinite(gbp_conversion) AND currency_code IS NOT NULL AND quote_date IS NOT NULL
GROUP BY ALL
