"""Session configuration, shared scratch storage and file system utilities."""
