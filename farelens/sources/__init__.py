"""Schemas, table readers and the stored fares/fetch_log tables."""
