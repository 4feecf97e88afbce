WITH entries AS (
    SELECT DISTINCT subscription_id, paid_at, local_price, tax_type
    FROM transaction_log
    WHERE transaction_status = 'completed' AND subscription_id IS NOT NULL AND paid_at IS NOT NULL
      AND local_price IS NOT NULL
)
SELECT refund.subscription_id, refund.paid_at AS refund_at, refund.local_price AS refund_amount,
       payment.paid_at AS payment_at, payment.local_price AS payment_amount
FROM entries AS refund
LEFT JOIN entries AS payment
       ON payment.subscription_id = refund.subscription_id AND payment.tax_type = 'payment'
      AND payment.local_price > 0 AND payment.paid_at BETWEEN refund.paid_at - INTERVAL 28 DAYS AND refund.paid_at
WHERE refund.tax_type = 'refund'
QUALIFY row_number() OVER (PARTITION BY refund.subscription_id, refund_at, refund_amount
                           ORDER BY payment_at DESC, payment_amount DESC) = 1
