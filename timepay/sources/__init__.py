"""Readers for the HR system and biometric landing tables."""

from timepay.sources.tables import TABLES, read_table, read_tables

__all__ = ["TABLES", "read_table", "read_tables"]
