"""Data ingestion from the order file inbox and the source system's master tables."""
