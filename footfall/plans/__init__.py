"""Batch jobs that load the layers of a persisted warehouse."""
