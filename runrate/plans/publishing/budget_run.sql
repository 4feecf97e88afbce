SELECT 'retention_curves' AS table_name, * FROM {{control_total of=retention_curves measure=retention_curve_rate}}
UNION ALL
SELECT 'cohort_panel', * FROM {{control_total of=cohort_panel measure=active_users}}
UNION ALL
SELECT 'acquisition_plan', * FROM {{control_total of=acquisition_plan measure=active_users}}
UNION ALL
SELECT 'budget_forecast', * FROM {{control_total of=budget_forecast measure=converted_predicted_amortised_revenue}}
UNION ALL
SELECT 'churn_rate', * FROM {{control_total of=churn_rate measure=predicted_active_users}}
UNION ALL
SELECT 'offer_forecast', * FROM {{control_total of=offer_forecast measure=gbp_amortised_revenue}}
UNION ALL
SELECT 'refund_forecast', * FROM {{control_total of=refund_forecast measure=gbp_amortised_revenue}}
