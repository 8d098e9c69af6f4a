"""A clickstream warehouse on Spark that builds validated entities, marts and monitoring from raw messages."""

__version__ = "0.1.0"
