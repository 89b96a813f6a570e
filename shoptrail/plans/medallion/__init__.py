"""Batch stages of the medallion pipeline: gold tables and data quality checks for each layer."""
