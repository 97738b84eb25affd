"""Table schemas, readers, writers and stored-table helpers."""

from stancegrid.sources import files, schemas, tables

__all__ = ["files", "schemas", "tables"]
