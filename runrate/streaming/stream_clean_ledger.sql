SELECT * FROM {{clean_transactions}}
