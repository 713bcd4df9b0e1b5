"""Readers and writers: Parquet tables, CSV inputs, raw uploads and snapshots."""
