"""Subscription revenue forecasting on Apache Spark: a multi-year budget and a daily flash estimate."""

from runrate.config import DEFAULT_CONFIG, SCENARIOS, ForecastConfig, TermRule

__all__ = ["DEFAULT_CONFIG", "SCENARIOS", "ForecastConfig", "TermRule"]
