SELECT * FROM {{term_signups}} WHERE seed_rows > 1
