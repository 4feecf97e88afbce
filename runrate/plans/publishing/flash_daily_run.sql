SELECT *, (SELECT max(paid_at)::DATE FROM transaction_log WHERE transaction_status = 'completed') AS ledger_through
FROM (
    SELECT 'net_user_billing' AS table_name, * FROM {{control_total of=net_user_billing measure=summed_local_price}}
    UNION ALL
    SELECT 'flash_actuals', * FROM {{control_total of=flash_actuals measure=gbp_amortised_revenue}}
    UNION ALL
    SELECT 'flash_upcoming', * FROM {{control_total of=flash_upcoming measure=due_users}}
    UNION ALL
    SELECT 'flash_month_end', * FROM {{control_total of=flash_month_end measure=forecast_gbp}}
)
