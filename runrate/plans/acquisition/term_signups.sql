-- Past signups per term and month.
SELECT {{term_key}}, signup_cohort, count(*) AS seed_rows, sum(total_cohort_users)::BIGINT AS total_cohort_users
FROM {{cohort_panel}}
WHERE month_index = 0
GROUP BY ALL
