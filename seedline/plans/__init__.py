"""Runnable batch jobs.

Each job takes a SparkSession and the directory of input tables and returns its result as a DataFrame. Jobs
that write tables also take ``output_dir``; without it they write to a new directory in shared storage.
A module ``<name>_sql`` provides a reference implementation of ``<name>`` in plain DuckDB SQL, and the tests
compare the results of the two.
"""
