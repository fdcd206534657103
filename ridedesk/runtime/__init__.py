"""Utilities for the Spark session, file system access and shared scratch storage."""
