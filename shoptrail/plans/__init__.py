"""Batch jobs over the stored tables, grouped by purpose."""
