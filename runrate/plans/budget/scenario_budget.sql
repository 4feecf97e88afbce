SELECT '{{scenario}}' AS scenario, *
FROM {{monthly_budget traffic=scenario_assumptions cvr=scenario_assumptions share=scenario_assumptions
                      uplift=scenario_uplift}}
