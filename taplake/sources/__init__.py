"""Readers and writers for the paginated API, its request logs, JSON snapshots and Parquet tables."""
