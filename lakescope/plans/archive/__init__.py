"""Queries on the directory listing of a file store."""
