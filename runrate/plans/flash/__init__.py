"""Flash reporting: revenue from billed transactions and the month-end forecast for the current month."""
