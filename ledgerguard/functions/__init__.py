"""Shared column expressions, statistics and join helpers."""
