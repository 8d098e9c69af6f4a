"""Data sources: input tables, text files, topics and shared storage."""
