"""Batch jobs that validate inputs, chain operators and write the results."""
