SELECT count(*) AS row_count, coalesce(sum({{measure}}), 0)::DOUBLE AS control_total FROM {{of}}
