"""Parse raw CSV return files stored one physical line per row.

A file is its lines ordered by ``line_no``; line 1 is the header.  Columns
are bound by header name, never by position, because every file orders its
columns differently and carries a different set of extras.

Parsing is done with Spark's own string functions, row by row in the JVM:

* one trailing carriage return is removed;
* fields are the matches of a CSV field pattern after a leading comma is
  prepended (so every field, empty ones included, starts at a comma); a
  double-quoted field must end at a comma or the end of the line, loses its
  quotes, and ``""`` inside it becomes ``"``;
* an unquoted ``NA`` is NULL.

A data line is malformed when its field count differs from its header's
(an empty line has one field) or a non-NULL year or vote count is not an
optional ``-`` followed by digits that fit the column's type.  Each data line
joins a copy of its file's header; there are several, so that no task gets all
lines of a large file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.session import cut_lineage
from shiftlens.sources.tables import RETURN_COLUMNS

# One CSV field after its separating comma: a quoted field that ends at a
# comma or the end of the line, or a run of non-comma characters.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
QUOTED = r'^"(?s:(.*))"$'

PARSED_COLUMNS = ["file_name", "line_no"] + [c for c, _ in RETURN_COLUMNS]
NUMERIC = {"year": "int", "candidatevotes": "bigint", "totalvotes": "bigint"}

FIELD_COUNT = "FIELD_COUNT"
BAD_NUMBER = "BAD_NUMBER"

# Copies of each header; a file's lines are joined in as many groups.
HEADER_COPIES = 32


def strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Raw field texts of a CSV line, quotes still on.

    Lines without a double quote (nearly all) take a plain split at commas;
    only quoted lines pay for the field pattern.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)


def field_value(raw: Column) -> Column:
    """Field text: quotes removed and unescaped; unquoted ``NA`` is NULL."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(F.substring(raw, 2, F.greatest(F.length(raw) - 2, F.lit(0))), '""', '"')
    return F.when(quoted, inner).when(raw == F.lit("NA"), F.lit(None).cast("string")).otherwise(raw)


def parse_return_lines(lines: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split return-file lines into (parsed rows, quarantined lines).

    Parsed rows: file_name, line_no and the nine returns columns, typed.
    Quarantined lines: file_name, line_no, line as stored, reason; lines of a
    file without a header are among them, as no field count is right for them.  ``materialize`` parses the lines once
    for both results.
    """
    cleaned = lines.select(
        "file_name", "line_no", "line", F.transform(split_fields(strip_cr(F.col("line"))), field_value).alias("_fields")
    )
    group = F.pmod("line_no", F.lit(HEADER_COPIES)).alias("_group")
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name", F.explode(F.sequence(F.lit(0), F.lit(HEADER_COPIES - 1))).alias("_group"), F.col("_fields").alias("_header"))
    data = cleaned.where(F.col("line_no") != 1).select("*", group).join(headers, ["file_name", "_group"], "left")

    def pick(name: str) -> Column:
        idx = F.array_position(F.col("_header"), F.lit(name))
        return F.when(idx > 0, F.try_element_at(F.col("_fields"), idx.cast("int")))

    texts = [pick(c).alias(f"_t_{c}") for c, _ in RETURN_COLUMNS]
    staged = data.select(
        "file_name", "line_no", "line",
        F.when(F.col("_header").isNull() | (F.size("_fields") != F.size("_header")), FIELD_COUNT).alias("_fault"),
        *texts,
    )
    bad_number = F.lit(False)
    for c, t in NUMERIC.items():
        txt = F.col(f"_t_{c}")
        ok = txt.rlike(r"\A-?[0-9]+\z") & txt.try_cast(t).isNotNull()
        bad_number = bad_number | (txt.isNotNull() & ~F.coalesce(ok, F.lit(False)))
    staged = staged.withColumn("_fault", F.coalesce("_fault", F.when(bad_number, BAD_NUMBER)))
    if materialize:
        staged = cut_lineage(staged)

    parsed = staged.where(F.col("_fault").isNull()).select(
        "file_name",
        "line_no",
        *[
            (F.col(f"_t_{c}").cast(t) if c in NUMERIC else F.col(f"_t_{c}")).alias(c)
            for c, t in RETURN_COLUMNS
        ],
    )
    quarantined = staged.where(F.col("_fault").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_fault").alias("reason"))
    return parsed, quarantined
