"""Subscriber signup forecasts per term and month."""
