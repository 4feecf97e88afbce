WITH totals AS (
    SELECT currency, year_month, sum(user_count * summed_local_price::DECIMAL(19, 2)) AS cash,
           sum(amortised_revenue) AS earned
    FROM {{flash_actuals}} GROUP BY ALL
),
calendar AS (
    SELECT currency, unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH))::DATE AS year_month
    FROM totals GROUP BY currency
)
SELECT currency, year_month,
       coalesce(sum(cash - earned) OVER (months ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS opening_deferred,
       coalesce(cash, 0)::DECIMAL(28, 2) AS billed_cash, coalesce(earned, 0) AS earned_revenue,
       sum(cash - earned) OVER months AS closing_deferred
FROM calendar LEFT JOIN totals USING (currency, year_month)
WINDOW months AS (PARTITION BY currency ORDER BY year_month)
