-- The missing values in each column of one table.
WITH counts AS (
    SELECT count(*) - count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)))
    FROM {{profiled}}
)
SELECT '{{profiled}}' AS table_name, column_name, (SELECT count(*) FROM {{profiled}}) AS row_count, null_count
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE null_count)
