"""Predefined queries. Each takes a SparkSession and a warehouse directory and returns a DataFrame.

Queries that wrap a job run it and write its tables to ``output``, which defaults to a scratch directory. Each
module has a companion ``_sql`` module with equivalent DuckDB SQL, and the tests check that their results match.
"""
