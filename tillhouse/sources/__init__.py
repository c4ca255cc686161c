"""Readers and writers for CSV, Parquet, JDBC, SQL views, versioned folders and scratch space."""
