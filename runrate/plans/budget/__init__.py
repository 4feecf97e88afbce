"""Budget forecast of subscribers, revenue and KPIs for every cohort over the forecast horizon."""
