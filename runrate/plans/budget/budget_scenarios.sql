SELECT * FROM {{scenario_budget scenario=v1}}
UNION ALL
SELECT * FROM {{scenario_budget scenario=v2 tail_months=28 use_uplift=true unplanned_price=EUR99.00 withdraw=true}}
UNION ALL
SELECT * FROM {{scenario_budget scenario=v3 tail_months=28 use_uplift=true unplanned_price=EUR99.00 withdraw=true}}
