"""Typed reading of the twelve raw clinic extracts and their cleaning."""

from clinicflow.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES, CODE_COLUMNS, ROW_KEYS
from clinicflow.sources.reader import Sources, clean_text, read_source, latest_appointments

__all__ = [
    "SOURCE_SCHEMAS",
    "SOURCE_TABLES",
    "CODE_COLUMNS",
    "ROW_KEYS",
    "Sources",
    "clean_text",
    "read_source",
    "latest_appointments",
]
