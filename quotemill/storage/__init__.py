"""Warehouse storage: keyed Parquet tables with atomic commits, and scratch space."""
