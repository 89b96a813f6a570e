"""Readers and writers for topics, Parquet tables, streaming sinks and shared scratch space."""
