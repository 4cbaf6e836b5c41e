"""Batch jobs that write files or maintain tables."""
