"""Paying customer analytics: user counts, spend, and conversion and churn propensity."""
