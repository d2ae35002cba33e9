"""Predefined queries over a data folder. Each takes ``(spark, folder)`` and returns a DataFrame.

The folder contains the tables described in ``sources.dataset``. Queries that run a job create a new
workspace for it in the shared scratch folder and return the job's output.
"""
