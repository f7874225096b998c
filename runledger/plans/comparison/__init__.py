"""Comparisons between runs and against production."""
