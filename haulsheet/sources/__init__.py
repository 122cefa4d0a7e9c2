"""I/O for tables, directory trees, PDF content and the shared workspace."""
