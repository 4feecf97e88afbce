"""Scheduled runs and CSV reports."""
