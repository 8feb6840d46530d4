"""Queries that train models on scan and run history."""
