"""Typed readers of the input tables, cleaning with quarantine, and job output tables."""
