WITH known AS (
    SELECT subscription_id, user_id, term_id, package_type, count(*) AS copies
    FROM subscription_snapshots WHERE run_date = DATE '2025-10-17' GROUP BY ALL
),
paid AS (SELECT * FROM transaction_log WHERE transaction_status = 'completed' AND subscription_id IS NOT NULL),
compared AS (
    SELECT subscription_id, count(loaded_at) AS ledger_rows, coalesce(max(copies), 0) AS snapshot_rows,
           max(known.package_type) AS package,
           bool_or((paid.user_id = known.user_id AND paid.term_id = known.term_id) IS NOT TRUE) AS differs
    FROM paid FULL JOIN known USING (subscription_id) GROUP BY 1
),
findings AS (
    SELECT subscription_id,
           unnest([if(snapshot_rows = 0, 'no_subscription', NULL),
                   if(ledger_rows = 0 AND package IS DISTINCT FROM 'App Subscription', 'no_payment', NULL),
                   if(ledger_rows > 0 AND snapshot_rows > 0 AND differs, 'key_mismatch', NULL),
                   if(snapshot_rows > 1, 'repeated_snapshot_row', NULL)]) AS finding,
           ledger_rows, snapshot_rows
    FROM compared
)
SELECT * FROM findings WHERE finding IS NOT NULL
