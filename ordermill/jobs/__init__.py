"""Batch jobs that load, convert, merge and delete data."""
