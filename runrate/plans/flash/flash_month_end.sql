WITH lines AS (
    SELECT *, term_type IN ('Current Annual', 'Current Monthly', 'Legacy Annual', 'Legacy Monthly', 'Student',
                            'COP', 'No Category') AS subscribes
    FROM {{month_end_lines}}
)
SELECT geo, term_type IN ('Recurring Donations', 'Single Donation') AS is_donation,
       coalesce(sum(forecasted_gbp_amortised_revenue), 0) AS forecast_gbp,
       coalesce(sum(gbp_amortised_revenue), 0) AS booked_gbp,
       coalesce(sum(added_gbp_revenue) FILTER (summed_local_price >= 0), 0) AS added_gbp,
       coalesce(sum(forecasted_amortised_revenue) FILTER (summed_local_price <= 0), 0) AS forecast_refunds,
       coalesce(sum(forecasted_user_base) FILTER (subscribes), 0) AS subscriber_base,
       coalesce(sum(forecasted_user_base) FILTER (subscribes AND flash_tenure = 'trialist'), 0) AS trialist_base
FROM lines
GROUP BY 1, 2
