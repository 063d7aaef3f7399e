"""Sinks for Parquet stages, merged tables, bulk files and search clusters."""
