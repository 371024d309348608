"""Spark access-governance analytics: identity product usage by application, and access control gaps."""

__version__ = "0.1.0"
