-- The fields of the CSV record in line_text, unquoted.
[if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
 FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
