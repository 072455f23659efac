"""Delivered order files: reading, cleaning, splitting and validating lines.

A delivered file is comma-separated text without a header, one order line
per text line, with standard double-quote quoting.  The library works on a
*lines table* with one row per physical line::

    file_name STRING, line_no BIGINT, line STRING, received_at TIMESTAMP

:func:`read_delivered_files` builds that table from a folder of raw files;
a table already landed in that shape is read with ``spark.read.parquet``.

Parsing is JVM-side: ``from_csv`` splits the quoted fields, a regular
expression counts them (``from_csv`` cannot tell an empty field from a
missing one), and each field gets a validity flag and a typed value built
from ``try_cast`` and ``try_make_timestamp_ntz``.  Nothing leaves the JVM and
every line is handled by the task that read it.  Catalyst drops the checks
a query does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import instant_to_ntz

# Position, column name and kind of the fifteen fields of an order line.
LINE_FIELDS = (
    (0, "record_no", "bigint"),
    (1, "region", "text"),
    (2, "country", "text"),
    (3, "item_type", "text"),
    (4, "sales_channel", "text"),
    (5, "order_priority", "text"),
    (6, "order_date", "datetime"),
    (7, "order_id", "bigint"),
    (8, "ship_date", "optional_datetime"),
    (9, "units_sold", "int"),
    (10, "unit_price", "decimal"),
    (11, "unit_cost", "decimal"),
    (12, "total_revenue", "decimal"),
    (13, "total_cost", "decimal"),
    (14, "total_profit", "decimal"),
)
FIELD_COUNT = len(LINE_FIELDS)

# Spark type of each field kind.
SPARK_TYPES = {"bigint": "bigint", "int": "int", "text": "string", "decimal": "double",
               "datetime": "timestamp_ntz", "optional_datetime": "timestamp_ntz"}
POSITION = {name: pos for pos, name, _ in LINE_FIELDS}
KIND = {name: kind for _, name, kind in LINE_FIELDS}

# Reason given for a line with more fields than the fixed layout allows.
EXTRA_FIELDS_REASON = "field_count"

_SPLIT_SCHEMA = ", ".join(f"f{i} string" for i in range(FIELD_COUNT + 1))
_CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0000", "mode": "PERMISSIVE"}

_DECIMAL_TEXT = r"^[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t]*\z"
_DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A quoted section starts with a quote that opens a field.
_QUOTED = r'(^|,)"[^"]*+(?:""[^"]*+)*+"'


# ------------------------------------------------------------------ reading

def delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` and ``path`` of the files below a folder; none is opened."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select(F.col("_metadata.file_path").alias("file_name"), "path"))


def read_delivered_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a folder of delivered text files, or chosen files, into the lines table.

    Files are read in splits by many tasks.  Line numbers come from the
    row's position inside its split (a per-partition increasing id) plus the
    line counts of the same file's earlier splits, computed from a small
    per-split table; no file is gathered into one task.  ``received_at`` is
    the file's modification time as a UTC wall-clock value.

    The increasing id is stable for a file scan: the same files give the
    same splits in the same partitions, read in the same order, so a task
    that is run again (for instance after an executor is lost) numbers its
    lines the same way.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        instant_to_ntz(F.col("_metadata.file_modification_time")).alias("received_at"),
        F.monotonically_increasing_id().alias("_id"))
    blocks = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                    F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "_block", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    line_no = (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("bigint")
    return (raw.join(blocks, ["file_name", "_block"])
            .select("file_name", line_no.alias("line_no"), "line", "received_at"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of delivered files: a landed lines table (a path ending in
    ``.parquet``) or a folder of raw delivered files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_delivered_files(spark, path)


def read_sales_csv(spark: SparkSession, path: str, header: bool = False,
                   on_error: str = "drop") -> DataFrame:
    """Typed order rows of the delivered files at ``path`` (see
    :func:`sales_csv_scan`)."""
    return sales_csv_scan(read_lines(spark, path), on_error=on_error, header=header)


# ----------------------------------------------------------------- cleaning

def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop one trailing carriage return and a leading byte-order mark, and
    skip lines that are empty after trimming white space."""
    text = F.regexp_replace(F.regexp_replace(F.col("line"), r"\r\z", ""), "^\ufeff", "")
    return (lines.withColumn("line", text)
            .where(~F.col("line").rlike(r"^\s*\z")))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``_f`` (fields 0..15 as strings) and ``n_fields`` to cleaned lines.

    The field count is one more than the commas left after removing quoted
    sections; a field at a position below the count is present (an empty
    field is the empty string), one at or above it is missing (null).

    Both are produced by a one-row generator (``inline``): the optimizer
    does not push later filters below a generator, so each line is split
    once instead of once per use of each field.
    """
    unquoted = F.regexp_replace(F.col("line"), _QUOTED, "$1")
    n_fields = F.size(F.split(unquoted, ",", -1))
    parts = F.struct(F.from_csv(F.col("line"), _SPLIT_SCHEMA, _CSV_OPTIONS).alias("_f"),
                     n_fields.alias("n_fields"))
    return lines.select("*", F.inline(F.array(parts)))


def raw_field(pos: int) -> Column:
    """Text of field ``pos``: empty string if empty, null if missing."""
    return F.when(F.col("n_fields") > pos, F.coalesce(F.col(f"_f.f{pos}"), F.lit("")))


# --------------------------------------------------------------- validation

def _strip_blanks(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")


def _datetime_value(c: Column) -> Column:
    ok_text = c.rlike(_DATETIME_TEXT)
    parts = [F.substring(c, start, length).try_cast("int")
             for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    seconds_ok = parts[5] < 60
    return F.when(ok_text & seconds_ok, F.try_make_timestamp_ntz(*parts))


def field_value(name: str) -> Column:
    """Typed value of a field, null when it is missing or does not parse."""
    raw = raw_field(POSITION[name])
    kind = KIND[name]
    if kind == "text":
        return raw
    if kind in ("int", "bigint"):
        return F.btrim(raw, F.lit(" \t")).try_cast(kind)
    if kind == "decimal":
        return F.when(raw.rlike(_DECIMAL_TEXT), _strip_blanks(raw).try_cast("double"))
    if kind == "datetime":
        return _datetime_value(raw)
    if kind == "optional_datetime":
        return F.when(raw != "", _datetime_value(raw))
    raise ValueError(kind)


def field_ok(name: str) -> Column:
    """True when a field is present and valid for its kind.

    Refers to the columns :func:`with_typed_fields` adds.
    """
    raw = F.col(f"_raw_{name}")
    kind = KIND[name]
    if kind == "text":
        return raw.isNotNull()
    if kind == "optional_datetime":
        return raw.isNotNull() & ((raw == "") | F.col(name).isNotNull())
    return F.col(name).isNotNull()


def with_typed_fields(parsed: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Add, for each named field, its raw text ``_raw_<name>`` and its typed
    value ``<name>`` (null when missing or invalid).

    The values come out of one generator row, so every regular expression
    and cast runs once per line even when filters and several outputs use
    the same field.
    """
    cols = []
    for name in dict.fromkeys(names):
        cols.append(raw_field(POSITION[name]).alias(f"_raw_{name}"))
        cols.append(field_value(name).alias(name))
    return parsed.select("*", F.inline(F.array(F.struct(*cols))))


def leftmost_bad(used: tuple[str, ...], min_fields: int = 0,
                 max_fields: int | None = None) -> Column:
    """Name of the leftmost bad field, or null when the line is usable.

    ``used`` fields must be present and valid; any other position below
    ``min_fields`` must at least be present.  With ``max_fields``, a line
    with more fields is bad for :data:`EXTRA_FIELDS_REASON` when nothing to
    its left is.
    """
    expr = None
    for pos, name, _ in LINE_FIELDS:
        if name in used:
            bad = ~field_ok(name)
        elif pos < min_fields:
            bad = F.col("n_fields") <= pos
        else:
            continue
        expr = F.when(bad, name) if expr is None else expr.when(bad, name)
    if max_fields is not None:
        extra = F.col("n_fields") > max_fields
        expr = F.when(extra, EXTRA_FIELDS_REASON) if expr is None \
            else expr.when(extra, EXTRA_FIELDS_REASON)
    return expr if expr is not None else F.lit(None).cast("string")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Clean and split a lines table, keeping its identifying columns."""
    return split_fields(clean_lines(lines))


# -------------------------------------------------------------- the scan

# Fields a positional scan of the sales layout reads.
SCAN_FIELDS = ("region", "country", "item_type", "order_date", "order_id", "units_sold",
               "unit_price", "total_profit")


def skip_headers(lines: DataFrame, header: bool) -> DataFrame:
    """Without the first line of every file when files start with a header."""
    return lines.where(F.col("line_no") > 1) if header else lines


def sales_csv_scan(lines: DataFrame, on_error: str = "drop", header: bool = False) -> DataFrame:
    """Typed order rows from delivered lines, with the fixed positional layout.

    ``on_error="drop"`` leaves out lines where any of the eight used fields
    is missing or does not parse; ``on_error="fail"`` stops the job at the
    first such value with an error naming the column, file and line.  With
    ``header`` the first line of every file is skipped; without it a header
    line is a bad line (its order date does not parse).
    """
    parsed = with_typed_fields(parse_lines(skip_headers(lines, header)), SCAN_FIELDS)
    if on_error == "drop":
        ok = F.lit(True)
        for name in SCAN_FIELDS:
            ok = ok & field_ok(name)
        return parsed.where(ok).select(*SCAN_FIELDS)
    if on_error != "fail":
        raise ValueError("on_error must be 'drop' or 'fail'")
    cols = []
    for name in SCAN_FIELDS:
        message = F.concat(F.lit(f"bad value in column {name} at "), F.col("file_name"),
                           F.lit(":"), F.col("line_no").cast("string"))
        cols.append(F.when(field_ok(name), F.col(name))
                    .otherwise(F.raise_error(message)).alias(name))
    return parsed.select(*cols)


def sales_csv_rejects(lines: DataFrame, header: bool = False) -> DataFrame:
    """Every non-blank line that the scan drops, with its leftmost bad field."""
    parsed = with_typed_fields(parse_lines(skip_headers(lines, header)), SCAN_FIELDS)
    reason = leftmost_bad(SCAN_FIELDS)
    return (parsed.select("file_name", "line_no", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# Field names and types of a fully loaded order line.
ORDER_COLUMNS = tuple(name for _, name, _ in LINE_FIELDS)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines with all fifteen fields typed and the load ``reason``
    (null for a loadable line)."""
    typed = with_typed_fields(parse_lines(lines), ORDER_COLUMNS)
    return typed.withColumn("reason", ingest_reason())


def typed_orders(typed: DataFrame) -> DataFrame:
    """All fifteen typed fields plus the line's source (from :func:`typed_lines`)."""
    return typed.select(*ORDER_COLUMNS, F.col("file_name").alias("source_file"),
                        "line_no", "received_at")


def ingest_reason() -> Column:
    """Leftmost reason a line cannot be loaded as a full order row."""
    return leftmost_bad(ORDER_COLUMNS, FIELD_COUNT, FIELD_COUNT)
