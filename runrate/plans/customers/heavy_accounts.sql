SELECT user_id, (sum(count(*)) OVER ())::BIGINT AS total_rows, count(*) AS estimated_rows
FROM transaction_log
WHERE transaction_status = 'completed' AND user_id IS NOT NULL
GROUP BY user_id
QUALIFY estimated_rows * 200 >= total_rows
