-- The signup trend of every term, restarted from each of the last thirteen actual months, in integer arithmetic.
WITH RECURSIVE cohorts AS (
    SELECT struct_pack({{term_key}}) AS term, signup_cohort, total_cohort_users,
           unnest(generate_series(DATE '2024-09-01', DATE '2025-09-01', INTERVAL 1 MONTH))::DATE AS cutoff_month
    FROM {{term_signups}}
),
known AS (
    SELECT term, cutoff_month, map(list(signup_cohort), list(total_cohort_users)) AS sizes,
           generate_series(min(signup_cohort), cutoff_month, INTERVAL 1 MONTH) AS months
    FROM cohorts WHERE signup_cohort <= cutoff_month GROUP BY term, cutoff_month
),
paths (term, cutoff_month, step, newest_first) AS (
    SELECT term, cutoff_month, 0, list_reverse([coalesce(sizes[month::DATE], 0) FOR month IN months])[:6]
    FROM known
    UNION ALL
    SELECT term, cutoff_month, step + 1,
           list_prepend(points // weight + (2 * (points % weight) + points // weight % 2 > weight)::BIGINT,
                        newest_first)[:6]
    FROM (
        SELECT *, list_sum([250, 250, 250, 84, 83, 83][:len(newest_first)])::BIGINT AS weight,
               list_sum([size * [250, 250, 250, 84, 83, 83][i] FOR size, i IN newest_first])::BIGINT AS points
        FROM paths WHERE step < 27
    )
)
SELECT term, cutoff_month, (cutoff_month + to_months(step))::DATE AS signup_cohort, newest_first[1] AS signups
FROM paths
WHERE step > 0
