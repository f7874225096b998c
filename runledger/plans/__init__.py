"""Predefined queries over a data folder, each a function of ``(spark, folder)`` that returns a DataFrame.

They call operators and jobs with fixed parameters and write any job output to a new scratch folder.
Queries expressible in SQL have an equivalent DuckDB statement next to the code; the tests compare their results.
"""
