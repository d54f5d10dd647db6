"""Predefined queries over a directory containing the standard tables (see ``txrisk.schema``).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job also accept
``output``, the directory for the job's tables, which defaults to a new scratch directory.

Each ``*_sql`` module holds DuckDB SQL reference implementations of the matching module's queries.
They follow the definitions directly and are not optimised for scale. The tests compare the Spark
results against them.
"""
