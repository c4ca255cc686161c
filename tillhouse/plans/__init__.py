"""Batch jobs that read input data, apply the operators and write the results."""
