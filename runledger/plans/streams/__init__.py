"""Streaming jobs that process all available data in a data folder and then stop."""
