"""Readers and writers for loan tables and result tables."""

from credspark.sources.loan_tables import (
    HISTORY_TABLES,
    LOAN_TABLES,
    SCHEMAS,
    SchemaError,
    conform,
    read_table,
    read_tables,
    store_tables,
)
from credspark.sources.results import read_result, write_result

__all__ = [
    "HISTORY_TABLES", "LOAN_TABLES", "SCHEMAS", "SchemaError", "conform", "read_table",
    "read_tables", "store_tables", "read_result", "write_result",
]
