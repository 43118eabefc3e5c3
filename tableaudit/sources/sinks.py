"""Result sinks: save evidence as files, replacing earlier output.

By default a result is one part file with a header, which is what a person
opening the evidence expects; that funnels the rows through one task, so
large results pass ``num_files=None`` and are written by every task in
parallel (each file with its own header). ``coalesce(1)`` is never used: it
would make the upstream scan single-threaded too.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.sources.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, TIMESTAMP_TEXT_FORMAT

# Options by format; formats without an entry keep values exactly by themselves.
WRITE_OPTIONS = {"csv": CSV_WRITE_OPTIONS, "json": {"timestampFormat": TIMESTAMP_TEXT_FORMAT}}

# Rows of one file of a result that may take many. Text with line breaks can't be split, so one task reads a whole file.
MOST_ROWS = 500_000


def _normal(path: str) -> str:
    p = path[len("file:") :] if path.startswith("file:") else path
    return os.path.normpath(p.replace("file://", "")) if "://" not in p else p.rstrip("/")


def refuse_input_overlap(df: DataFrame, path: str) -> None:
    """Raise when ``path`` holds (or is inside) a file the result is computed from."""
    out = _normal(path)
    for f in df.inputFiles():
        src = _normal(f)
        if src == out or src.startswith(out.rstrip("/") + "/") or out.startswith(src.rstrip("/") + "/"):
            raise ValueError(f"output path {path!r} holds an input of the result: {f!r}")


def write_options(fmt: str, columns: int) -> dict[str, str]:
    """Options under which rows of so many columns keep every value in files of this format."""
    options = dict(WRITE_OPTIONS.get(fmt, {}))
    if fmt == "csv" and columns == 1:
        # A lone empty field would be a blank line, which readers skip.
        options["nullValue"] = CSV_READ_OPTIONS["nullValue"]
    return options


def save_result(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    num_files: int | None = 1,
    options: dict[str, str] | None = None,
) -> None:
    """Write ``df`` to ``path`` (overwrite). CSV keeps NULL, '' and spaces apart.

    Without ``num_files`` a file has ``MOST_ROWS`` rows at most, so that a
    reader's tasks stay small however large the result is.
    """
    refuse_input_overlap(df, path)
    out = df.repartition(num_files) if num_files else df
    limit = {} if num_files else {"maxRecordsPerFile": str(MOST_ROWS)}
    out.write.mode("overwrite").format(fmt).options(**write_options(fmt, len(df.columns)) | limit | (options or {})).save(path)


def save_with_counts(
    df: DataFrame,
    violation: "F.Column",
    path: str,
    counts: dict[str, "F.Column"],
    fmt: str = "csv",
    num_files: int | None = 1,
) -> dict[str, int]:
    """Save the rows of ``df`` where ``violation`` holds and return exact counts over ``df``.

    The counts come from one aggregate, which reads only the columns the
    counts use and aggregates partially before its single tiny shuffle;
    then the offending rows are written. Counters observed inside a shuffle
    stage could be applied twice when a lost executor makes Spark rerun that
    stage, so they are not used for numbers that are reported.
    """
    totals = df.agg(*[c.alias(k) for k, c in counts.items()]).first().asDict()
    save_result(df.where(violation), path, fmt, num_files)
    return {k: int(v) for k, v in totals.items()}


def read_saved_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``save_result`` back under the same schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def read_saved(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Like ``read_saved_csv``, for a result saved in any format."""
    if fmt == "csv":
        return read_saved_csv(spark, path, schema)
    return spark.read.schema(schema).format(fmt).options(**WRITE_OPTIONS.get(fmt, {})).load(path)


def data_files(path: str) -> Sequence[str]:
    """Names of the data files of an output folder on any file system (hidden and marker files left out)."""
    return sorted(f.rsplit("/", 1)[-1] for f in SparkSession.active().read.format("binaryFile").load(path).inputFiles())
