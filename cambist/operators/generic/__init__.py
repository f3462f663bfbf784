"""Exact, skew-resistant versions of operations that normally process each key in a single task."""
