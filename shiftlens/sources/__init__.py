"""Readers for the returns feed and its companions."""

from shiftlens.sources.tables import (
    AMENDMENT_COLUMNS,
    RAW_RETURN_COLUMNS,
    RETURN_COLUMNS,
    read_amendments,
    read_raw_returns,
    read_region_groups,
    read_return_lines,
    read_returns,
    read_returns_csv,
    read_returns_table,
    table_path,
)

__all__ = [
    "AMENDMENT_COLUMNS",
    "RAW_RETURN_COLUMNS",
    "RETURN_COLUMNS",
    "read_amendments",
    "read_raw_returns",
    "read_region_groups",
    "read_return_lines",
    "read_returns",
    "read_returns_csv",
    "read_returns_table",
    "table_path",
]
