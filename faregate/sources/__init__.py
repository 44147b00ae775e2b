"""I/O for input tables, text directories, persisted tables and shared scratch space."""
