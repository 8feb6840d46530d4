"""Queries on the table folders of a Parquet feed and their registry."""
