"""Reading the source extracts: tables, CSV files and delivered raw lines."""

from salesmart.sources.tables import read_source, read_sources

__all__ = ["read_source", "read_sources"]
