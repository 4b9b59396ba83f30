"""Readers and writers for tables, intermediate CSV files, databases, metrics and models."""
