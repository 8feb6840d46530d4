"""Queries that read data lake files."""
