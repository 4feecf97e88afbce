-- One scenario's accepted figures, under the column names of the traffic plan and the two channel tables.
SELECT channel, if(sheet LIKE '%_views', plan_month, NULL) AS plan_month,
       if(sheet = 'cvr', figure, NULL) AS cvr, if(sheet = 'share', figure, NULL) AS percentage,
       if(sheet = 'article_views', figure, NULL) AS article_views,
       if(sheet = 'promo_views', figure, NULL) AS promo_views
FROM {{load_assumption_sheets}}
WHERE verdict = 'accepted' AND scenario = '{{scenario}}'
