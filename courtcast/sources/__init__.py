"""Readers and writers for Parquet tables, league CSV folders, prediction files and stored results."""
