"""Whole jobs over a folder of input tables: each function takes
``(spark, folder)`` and returns the job's result as a DataFrame."""
