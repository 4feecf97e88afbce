WITH judged AS (
    SELECT line_no, {{csv_fields}} AS fields,
           CASE WHEN len(fields) <> 6 THEN 'bad_field_count'
                WHEN NOT regexp_full_match(fields[2], '\d{1,9}(\.0)?') THEN 'bad_index'
                WHEN fields[6] <> '' AND isfinite(TRY_CAST(fields[6] AS DOUBLE)) IS NOT TRUE THEN 'bad_rate'
                ELSE 'accepted' END AS verdict,
           if(verdict = 'accepted', fields, NULL) AS kept
    FROM curve_file_lines WHERE line_no <> 1 AND line_text <> ''
)
SELECT line_no, kept[2]::DOUBLE::INT AS month_index, nullif(kept[3], '') AS geo, nullif(kept[4], '') AS cadence,
       nullif(kept[5], '') AS term_type, nullif(kept[6], '')::DOUBLE AS average_retention_rates_smoothed, verdict
FROM judged
