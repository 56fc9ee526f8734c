"""Batch jobs that load, merge, index and export. All are safe to rerun after a failure."""
