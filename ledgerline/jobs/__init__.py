"""Batch jobs that run operators, write the results to a warehouse and report run metrics."""
