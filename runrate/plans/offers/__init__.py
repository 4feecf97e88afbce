"""Ledger-based forecasts of discounted offers and refunds for the budget."""
