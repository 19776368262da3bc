"""Data sources and storage: files, databases and stored tables."""
