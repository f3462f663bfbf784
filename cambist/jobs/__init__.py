"""Batch jobs that take inputs and paths, write tables, and are safe to rerun if interrupted."""
