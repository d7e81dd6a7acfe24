"""The stored tables (idempotent Parquet writes), catalog entries and live-store writers."""
