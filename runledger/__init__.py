"""Workload mining and regression analytics for BI servers, built on Spark DataFrames."""

__version__ = "0.1.0"
