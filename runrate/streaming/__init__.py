"""Results that are updated incrementally as ledger loads and snapshots arrive, instead of being rebuilt daily.

A ledger row may arrive months late and must still be included, so no stream uses a watermark. Spark's state store
holds only aggregates, whose size is bounded by the number of calendar periods. State that grows with data volume
is kept in result tables, where each micro-batch reads and rewrites only the affected part.
"""
