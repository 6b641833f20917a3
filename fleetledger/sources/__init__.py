"""Scans of landed tables, spreadsheet folders and stored pages."""

from fleetledger.sources.tables import TableSource, read_table, stream_table

__all__ = ["TableSource", "read_table", "stream_table"]
