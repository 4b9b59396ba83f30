"""Predefined queries, each taking a SparkSession and a directory of Parquet tables.

Each ``_sql`` module provides DuckDB SQL equivalents of the matching module's queries for testing.
"""
