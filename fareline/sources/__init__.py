"""I/O for files, scratch directories, catalog tables and monthly tables."""
