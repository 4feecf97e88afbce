SELECT *, abs(billed_cash - amortised_revenue) <= 1e-8 + 1e-5 * abs(amortised_revenue)
          AND abs(payment_cash - base_revenue) <= 1e-8 + 1e-5 * abs(base_revenue) AS is_reconciled
FROM (
    SELECT term_id, summed_local_price, coalesce(sum(cash), 0)::DECIMAL(28, 2) AS billed_cash,
           coalesce(sum(amortised_revenue), 0) AS amortised_revenue,
           coalesce(sum(cash) FILTER (amount >= 0), 0)::DECIMAL(28, 2) AS payment_cash,
           coalesce(sum(user_base * amount / relevant_cadence_months) FILTER (amount >= 0), 0) AS base_revenue
    FROM (SELECT *, summed_local_price::DOUBLE AS amount, user_count * summed_local_price::DECIMAL(19, 2) AS cash
          FROM {{flash_actuals}})
    GROUP BY GROUPING SETS ((term_id, summed_local_price), ())
)
