"""Queries on historical scan records."""
