CASE WHEN package_type ILIKE '%subscriber%' OR package_type ILIKE '%subscription%' THEN 'Subscription'
     WHEN package_type ILIKE '%donation%' THEN 'Donation'
     WHEN package_type ILIKE '%other%' THEN 'Test'
     ELSE 'Other' END
