"""All storage, catalog and network I/O."""
