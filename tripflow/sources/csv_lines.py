"""Parse delivered trip export lines into typed raw trips.

Input is one row per text line: ``file_name, line_no, line``. Line 1 of each
file is its header, and fields bind to columns by header name, because export
files come with their columns in different orders. Parsing is done with
built-in string functions, so it runs in generated JVM code; the only join
is lines to their file's header, a table of one row per file that is
broadcast after a size check.

A line is rejected (kept aside with a reason, never dropped silently) when
its quotes are unbalanced, its field count differs from the header's, a time
is empty or not a calendar time ``yyyy-MM-dd HH:mm:ss[.fraction]``, or a
non-empty coordinate is not a number. Blank lines and repeated header lines
are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.calendar import TIME_PATTERN
from tripflow.operators.sizing import broadcast_if_small
from tripflow.schema import RAW_FIELDS

# One field: what follows a comma or the start, up to the next comma outside quotes.
# Possessive repeats read each character once, however long a damaged line is.
FIELD = r'(?<=^|,)(?:[^,"]++|"[^"]*+")*+'
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
TIME_COLUMNS = ("started_at", "ended_at")

REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


@dataclass
class ParsedLines:
    """Typed rows of good lines, and the rejected lines with their reason.

    ``checked`` holds every body line once: its reason (NULL when good),
    the typed fields, and the line text for rejected lines only. ``rows``
    and ``rejects`` are filters of it, so a caller that persists
    ``checked`` parses each line once for both outputs.
    """

    rows: DataFrame
    rejects: DataFrame
    checked: DataFrame


def _strip_cr(column: str) -> Column:
    """The column's text without one trailing carriage return."""
    c = F.col(column)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(text: Column) -> Column:
    """Fields of a comma-separated line, quotes left in place."""
    return F.regexp_extract_all(text, F.lit(FIELD), F.lit(0))


def unquote(field: Column) -> Column:
    """Strip surrounding quotes and undouble inner quotes; empty becomes NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def _quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, '"', ""))


def file_headers(lines: DataFrame, fields=RAW_FIELDS) -> DataFrame:
    """One row per file: header text, field count and each column's position."""
    header = lines.where(F.col("line_no") == 1).select(
        "file_name", _strip_cr("line").alias("header")
    )
    names = F.transform(split_fields(F.col("header")), unquote)
    return header.select(
        "file_name",
        "header",
        F.size(names).alias("n_fields"),
        *[
            F.array_position(names, name).cast("int").alias(f"_pos_{name}")
            for name, _ in fields
        ],
    ).distinct()


def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _unquote_sql(field: str) -> str:
    quote = sql_literal('"')
    inner = f"replace(substr({field}, 2, length({field}) - 2), {sql_literal(chr(34) * 2)}, {quote})"
    quoted = f"startswith({field}, {quote}) AND endswith({field}, {quote}) AND length({field}) >= 2"
    return f"nullif(CASE WHEN {quoted} THEN {inner} ELSE {field} END, '')"


def _typed_sql(name: str, dtype) -> str:
    value = f"_v_{name}"
    if isinstance(dtype, T.TimestampNTZType):
        return (
            f"CASE WHEN {value} RLIKE {sql_literal(TIME_PATTERN)} "
            f"THEN try_cast({value} AS TIMESTAMP_NTZ) END"
        )
    if isinstance(dtype, T.StringType):
        return value
    # A cast alone would also take "NaN", "Infinity" and "40.7d".
    return (
        f"CASE WHEN {value} RLIKE {sql_literal(NUMBER_PATTERN)} "
        f"THEN try_cast({value} AS {dtype.simpleString()}) END"
    )


def parse_export_lines(
    lines: DataFrame, fields=RAW_FIELDS, headers: DataFrame | None = None
) -> ParsedLines:
    """Bind every body line to its file's header, type it, and reject bad lines.

    ``headers`` (as built by ``file_headers``) may be given when the header
    lines are not part of ``lines``, as when lines arrive in batches.

    The work is split into successive projections (split, pick, type,
    check) so that each intermediate value is computed once per line. They
    are written as SQL expressions, which the session parses in one call
    per projection.
    """
    names = [name for name, _ in fields]
    if headers is None:
        headers = file_headers(lines, fields)
    headers = broadcast_if_small(headers).withColumnRenamed("file_name", "_h_file")
    body = lines.where(F.col("line_no") != 1).select(
        "file_name", "line_no", "line", _strip_cr("line").alias("_text")
    )
    joined = body.join(headers, body["file_name"] == headers["_h_file"], "left")
    split_sql = f"regexp_extract_all(_text, {sql_literal(FIELD)}, 0)"
    keep = ["file_name", "line_no", "line"]
    flags = ["_has_header", "_odd_quotes", "_bad_count"]
    split = joined.where(
        "NOT (coalesce(trim(_text) = '', false) OR coalesce(_text = header, false))"
    ).selectExpr(
        *keep,
        "_h_file IS NOT NULL AS _has_header",
        f"(length(_text) - length(replace(_text, {sql_literal(chr(34))}, ''))) % 2 = 1 AS _odd_quotes",
        f"size({split_sql}) != n_fields AS _bad_count",
        f"{split_sql} AS _parts",
        *[f"_pos_{name}" for name in names],
    )
    # The picked fields pass through a generator: filters on the checks
    # below then stop at it instead of being expanded into the parsing
    # expressions, which keeps the generated code small.
    picks = ", ".join(
        f"CASE WHEN _pos_{name} > 0 THEN try_element_at(_parts, _pos_{name}) END AS _r_{name}"
        for name in names
    )
    picked = split.selectExpr(*keep, *flags, f"inline(array(struct({picks})))")
    unquoted = picked.selectExpr(
        *keep, *flags, *[f"{_unquote_sql(f'_r_{name}')} AS _v_{name}" for name in names]
    )
    typed = unquoted.selectExpr(
        *keep,
        *flags,
        *[f"_v_{name}" for name in names],
        *[f"{_typed_sql(name, dtype)} AS {name}" for name, dtype in fields],
    )
    checks = ["WHEN NOT _has_header THEN 'no header'",
              "WHEN _odd_quotes THEN 'unbalanced quotes'",
              "WHEN _bad_count THEN 'field count'"]
    for name in TIME_COLUMNS:
        if name in names:
            checks.append(f"WHEN _v_{name} IS NULL THEN 'empty {name}'")
            checks.append(f"WHEN {name} IS NULL THEN 'bad {name}'")
    for name, dtype in fields:
        if isinstance(dtype, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType)):
            checks.append(f"WHEN _v_{name} IS NOT NULL AND {name} IS NULL THEN 'bad {name}'")
    checked = typed.selectExpr(
        *keep, f"CASE {' '.join(checks)} END AS reason", *names
    ).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    return split_checked(checked, names)


def split_checked(checked: DataFrame, names) -> ParsedLines:
    """Good rows and rejected lines of a checked line table."""
    rows = checked.where(F.col("reason").isNull()).select(*names)
    rejects = checked.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return ParsedLines(rows, rejects, checked)
