-- Every trial, with whether it converted once that can be told.
SELECT *,
       if(subscription_trial_end_date > DATE '2025-09-18', NULL, EXISTS (
           SELECT 1 FROM transaction_log AS ledger
           WHERE ledger.subscription_id = trials.subscription_id AND transaction_status = 'completed'
             AND local_price > 0 AND paid_at::DATE - trials.subscription_trial_end_date BETWEEN 0 AND 28
       ))::INT AS converted
FROM (SELECT DISTINCT * FROM subscription_snapshots WHERE run_date = DATE '2025-10-17') AS trials
WHERE subscription_trial_end_date IS NOT NULL AND customer_type = 'Subscription' AND package_type NOT ILIKE '%app%'
