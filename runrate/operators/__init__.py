"""DataFrame transformations that make up the forecast pipelines.

Raw rows are aggregated before any window function or list collection, so the data a task holds per key is
bounded by the number of calendar periods, not by the number of subscribers.
"""
