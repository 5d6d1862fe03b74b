"""Typed readers that bind columns by name.

Every reader selects the columns it needs by name and casts them to the
types the operators expect, so extra, missing-order or differently typed
columns in the stored files never shift values between columns.  Selecting
early also lets Parquet read only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The nine returns columns the trend rules use, with their types.
RETURN_COLUMNS: list[tuple[str, str]] = [
    ("year", "int"),
    ("state", "string"),
    ("state_po", "string"),
    ("county_name", "string"),
    ("candidate", "string"),
    ("party", "string"),
    ("mode", "string"),
    ("candidatevotes", "bigint"),
    ("totalvotes", "bigint"),
]

# All twelve columns of the raw returns feed, in stored order.
RAW_RETURN_COLUMNS: list[tuple[str, str]] = [
    ("year", "int"),
    ("state", "string"),
    ("state_po", "string"),
    ("county_name", "string"),
    ("county_fips", "bigint"),
    ("office", "string"),
    ("candidate", "string"),
    ("party", "string"),
    ("candidatevotes", "bigint"),
    ("totalvotes", "bigint"),
    ("version", "string"),
    ("mode", "string"),
]

AMENDMENT_COLUMNS: list[tuple[str, str]] = [
    ("amendment_id", "bigint"),
    ("year", "int"),
    ("state", "string"),
    ("state_po", "string"),
    ("county_name", "string"),
    ("county_fips", "bigint"),
    ("candidate", "string"),
    ("party", "string"),
    ("mode", "string"),
    ("candidatevotes", "bigint"),
    ("totalvotes", "bigint"),
    ("action", "string"),
    ("source", "string"),
    ("amended_at", "timestamp"),
    ("received_at", "timestamp"),
]

RETURN_LINE_COLUMNS: list[tuple[str, str]] = [
    ("file_name", "string"),
    ("line_no", "int"),
    ("line", "string"),
    ("received_at", "timestamp"),
]


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` by name and cast each to its type."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns])


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in columns)


def read_raw_returns(spark: SparkSession, path: str) -> DataFrame:
    """All twelve raw returns columns, typed."""
    return typed(spark.read.parquet(path), RAW_RETURN_COLUMNS)


def read_returns(spark: SparkSession, path: str) -> DataFrame:
    """The nine returns columns the trend rules use, bound by name."""
    return typed(spark.read.parquet(path), RETURN_COLUMNS)


def read_amendments(spark: SparkSession, path: str) -> DataFrame:
    return typed(spark.read.parquet(path), AMENDMENT_COLUMNS)


def read_return_lines(spark: SparkSession, path: str) -> DataFrame:
    return typed(spark.read.parquet(path), RETURN_LINE_COLUMNS)


def read_returns_csv(spark: SparkSession, path: str, null_value: str = "NA", line_breaks_in_fields: bool = True) -> DataFrame:
    """Raw returns from CSV files with a header, ``NA`` as NULL.

    Every field is read as text and then selected and cast by header name, so
    extra or reordered columns never shift values (a schema given to the CSV
    reader binds by position), and no inference pass over the data is needed.
    Quoted fields may hold commas, line breaks and doubled quotes, and a quoted
    empty field is empty text.  Lines end as they do on any system.  A file is read
    by one task; where no field holds a line break, turn ``line_breaks_in_fields`` off
    and large files are read in parts.
    """
    raw = spark.read.options(
        header=True, nullValue=null_value, emptyValue="", escape='"', multiLine=line_breaks_in_fields).csv(path)
    return typed(raw, RETURN_COLUMNS)


def read_returns_table(spark: SparkSession, name: str) -> DataFrame:
    """The nine returns columns from a named catalog table."""
    return typed(spark.table(name), RETURN_COLUMNS)


def read_region_groups(spark: SparkSession, path: str) -> DataFrame:
    return typed(spark.read.parquet(path), [("region", "string"), ("state", "string")])
