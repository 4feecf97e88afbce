if(subscription_trial_end_date IS NULL OR subscription_trial_end_date <= paid_at::DATE OR trial_cadence = 'No trial',
   'tenured', 'trialist')
