"""Subscriber retention: lifetimes, retention curves and the cohort panel of actuals."""
