"""Readers and writers for input tables, partitioned datasets and catalog tables."""
