"""Readers and writers: stored tables, CSV exports, databases and the feature store."""
