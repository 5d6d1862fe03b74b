"""Column-level helpers built only from ``pyspark.sql.functions``."""

from shiftlens.functions.numeric import percent_share, round2, truncate_to_int
from shiftlens.functions.text import (
    percent_text,
    signed_percent_label,
    thousands,
    title_case,
)

__all__ = [
    "percent_share",
    "round2",
    "truncate_to_int",
    "percent_text",
    "signed_percent_label",
    "thousands",
    "title_case",
]
