"""Batch jobs that connect operators to sinks, reports and data quality checks."""
