"""Source ingestion and incremental table updates."""
