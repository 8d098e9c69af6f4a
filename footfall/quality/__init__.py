"""Data quality: counts, profiles and integrity checks for every layer."""
