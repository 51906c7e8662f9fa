"""Batch jobs that write to a dataset: loading, redriving, rebuilding and maintenance."""
