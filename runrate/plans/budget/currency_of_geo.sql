CASE geo WHEN 'UK' THEN 'GBP' WHEN 'EUR' THEN 'EUR' WHEN 'US' THEN 'USD' END
