"""Spark jobs and reports for daily snapshots of index portfolios."""

__version__ = "0.1.0"
