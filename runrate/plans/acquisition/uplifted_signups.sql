SELECT * FROM {{planned_signups use_uplift=true unplanned_price=EUR99.00}}
