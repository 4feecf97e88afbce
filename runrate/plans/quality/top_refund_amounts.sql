SELECT row_number() OVER (ORDER BY summed_local_price DESC)::INT AS row_no, summed_local_price
FROM (SELECT DISTINCT summed_local_price FROM {{net_user_billing}} WHERE summed_local_price <= 0)
QUALIFY row_no <= 5
