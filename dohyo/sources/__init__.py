"""Readers and writers for the raw tables, lake tables and webhook payloads."""

from dohyo.sources.tables import read_table, write_table

__all__ = ["read_table", "write_table"]
