"""Readers for stored tables and raw feeds."""

from ferrule.sources.tables import read_table

__all__ = ["read_table"]
