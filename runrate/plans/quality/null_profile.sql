SELECT *, null_count / nullif(row_count, 0) AS null_share
FROM (
    SELECT * FROM {{missing_values profiled=transaction_log}}
    UNION ALL SELECT * FROM {{missing_values profiled=subscription_snapshots}}
    UNION ALL SELECT * FROM {{missing_values profiled=subscriptions_current}}
    UNION ALL SELECT * FROM {{missing_values profiled=fx_rates}}
)
