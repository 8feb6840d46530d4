"""Queries on notebook exits and the run log."""
