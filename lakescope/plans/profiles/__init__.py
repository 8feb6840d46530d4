"""Queries that profile tables."""
