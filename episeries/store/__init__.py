"""Keyed Parquet tables maintained by the jobs, and their schema definitions."""
