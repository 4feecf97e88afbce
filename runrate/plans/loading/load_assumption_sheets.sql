WITH cells AS (
    SELECT *, {{csv_fields}} AS fields, trim(fields[1], ' ') AS label, trim(coalesce(fields[2], ''), ' ') AS text,
           regexp_replace(replace(text, ',', ''), '%$', '') AS number
    FROM sheet_lines WHERE line_no <> 1
)
SELECT scenario, sheet, line_no, if(sheet IN ('cvr', 'share'), nullif(label, ''), NULL) AS channel,
       if(sheet NOT IN ('cvr', 'share') AND regexp_full_match(label, '\d{4}-\d\d-\d\d'),
          TRY_CAST(label AS DATE), NULL) AS plan_month,
       if(regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)'), TRY_CAST(number AS DOUBLE), NULL) AS figure,
       CASE WHEN channel IS NULL AND plan_month IS NULL THEN 'bad_label'
            WHEN figure IS NULL THEN 'bad_figure'
            ELSE 'accepted' END AS verdict
FROM cells
WHERE label <> '' OR text <> ''
