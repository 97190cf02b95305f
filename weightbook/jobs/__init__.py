"""Batch jobs that write tables to storage."""
