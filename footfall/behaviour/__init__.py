"""Visitor behaviour analytics: sessionization, paths, attribution, identity resolution, bot detection and ML models."""
