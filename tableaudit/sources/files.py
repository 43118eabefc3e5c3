"""File sources: Parquet, CSV, JSON lines and delimited text, read as text columns.

Spreadsheet-style checks want every declared column as text, so that a
malformed value survives the read and a check can report it. Text formats
get the declared schema passed to the reader (no inference pass); typed
formats are read as they are and the declared columns cast to text.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.functions import rules as R

# Timestamps keep microseconds and an explicit offset in text files.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV written so that NULL, '' and surrounding spaces stay apart: NULL is an
# unquoted empty field, '' a quoted one, and whitespace is never trimmed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "timestampFormat": TIMESTAMP_TEXT_FORMAT,
}

# The matching read options: an unquoted empty field becomes the NUL marker
# and from there NULL; a quoted empty field stays ''; quoted line breaks are
# kept by reading records that span lines.
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "multiLine": "true",
    "nullValue": "\u0000",
    "mode": "FAILFAST",
}


def text_schema(names: Sequence[str]) -> T.StructType:
    """An all-text schema for the given column names."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def as_text(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """The declared columns of ``df``, in the declared order, each as text.

    Integers become their decimal text (no sign for positives, no leading
    zeros); NULL stays NULL. Undeclared columns are left out.
    """
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"declared column(s) {missing} not in {df.columns}")
    return df.select(*[R.column(n).cast("string").alias(n) for n in names])


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def distinct_names(cells: Sequence[str | None]) -> list[str]:
    """Column names of a header row: a blank cell, or a name that is taken, is named by its position (``_c3``)."""
    names: list[str] = []
    for i, cell in enumerate(cells):
        names.append(cell if cell and cell not in names else f"_c{i}")
    return names


def csv_layouts(spark: SparkSession, path: str, **options: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` that share a header line, by its column names.

    A header is one line. Files are read on the executors, each by the task
    that has its start; the driver gets one line per file. A file without any
    line has no layout.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    numbered = lines.where("start = 0").withColumn("line", F.monotonically_increasing_id())
    first = numbered.groupBy("file").agg(F.min_by("value", "line").alias("header"))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, header in first.orderBy("file").collect():
        cells = next(csv.reader([header.removeprefix("\ufeff")], delimiter=options.get("sep", ",")), [])
        layouts.setdefault(tuple(distinct_names(cells)), []).append(unquote(file))
    return layouts


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str) -> DataFrame:
    """CSV files with a header each, read with exact-text options and merged by column name.

    Every value stands under the name that its own file's header gives it, so
    files may order their columns differently or lack some, which are then
    NULL. Without a ``schema`` the columns are text, in the order in which
    headers bring them; with one they are its columns, and a header that
    lacks one of them is an error.
    """
    layouts = csv_layouts(spark, path, **options)
    declared = {f.name: f.dataType for f in schema} if schema else {}
    for names, files in layouts.items():
        missing = [n for n in declared if n not in names]
        if missing:
            raise ValueError(f"declared column(s) {missing} not in the header of {files[0]!r}")
    if not layouts:
        return spark.createDataFrame([], schema or T.StructType([]))
    reader = spark.read.options(**{**CSV_READ_OPTIONS, **options})
    parts = [
        reader.schema(T.StructType([T.StructField(n, declared.get(n, T.StringType())) for n in names])).csv(files)
        for names, files in layouts.items()
    ]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return merged.select(*[R.column(n) for n in declared]) if schema else merged


def read_json(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """JSON lines under the declared text columns; a missing field reads as NULL."""
    return spark.read.schema(text_schema(names)).option("mode", "FAILFAST").json(path)


def read_delimited_text(
    spark: SparkSession, path: str, names: Sequence[str], sep: str = "\t", null_marker: str = "\\N"
) -> DataFrame:
    """Plain text lines split on ``sep`` into the declared columns.

    ``null_marker`` reads as NULL, an empty field as ''. The split keeps
    trailing empty fields; a line with too few fields gives NULLs.
    """
    parts = F.split(F.col("value"), _regex_literal(sep), -1)
    cols = []
    for i, n in enumerate(names):
        v = F.get(parts, i)
        cols.append(F.when(v == F.lit(null_marker), F.lit(None).cast("string")).otherwise(v).alias(n))
    return spark.read.text(path).select(*cols)


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in s)
