-- The eligible rows of one snapshot or of all, with unpaid grace days taken off their expiry.
SELECT *,
       CASE WHEN lower(status) = 'payment failure'
              OR (lower(status) = 'active' AND subscription_grace_period_start_date IS NOT NULL
                  AND ((subscription_id::HUGEINT * 7919 + 13) % 100 + 100) % 100 < {{loss_percent}})
            THEN user_access_expiration_date - 28
            ELSE user_access_expiration_date END AS adjusted_expiry
FROM subscription_snapshots
WHERE ({{every_snapshot}} OR run_date = DATE '{{run_date}}') AND start_date IS NOT NULL
  AND customer_type NOT IN ('Test', 'Membership') AND lower(package_type) NOT LIKE '%app%'
