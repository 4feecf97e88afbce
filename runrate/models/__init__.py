"""Statistical models that validate or refine the budget assumptions.

Spark aggregates subscribers into counts per feature combination, so fitting time does not grow with data volume.
"""
