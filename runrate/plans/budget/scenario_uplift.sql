SELECT plan_month, figure AS new_subscribers
FROM {{load_assumption_sheets}}
WHERE verdict = 'accepted' AND scenario = '{{scenario}}' AND sheet = 'uplift'
