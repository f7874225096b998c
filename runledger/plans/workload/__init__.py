"""Workload extraction from query history and production traffic analysis."""
