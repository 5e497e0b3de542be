"""Marketplace jobs. Each job takes a SparkSession and a data directory and returns a DataFrame.

Each ``_sql`` module reproduces its sibling module's exact results in DuckDB SQL, as a reference for the tests.
"""
