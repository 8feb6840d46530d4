"""Queries on the SCD Type 2 product history."""
