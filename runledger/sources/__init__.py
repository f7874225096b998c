"""Readers and writers for query history, query files, run logs and the run archive."""
