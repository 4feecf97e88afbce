SELECT * EXCLUDE (is_trialist, acquisition) FROM {{publish_base_report}}
