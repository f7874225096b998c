"""Structured Streaming jobs that process runs and query history as files arrive."""
