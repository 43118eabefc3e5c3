"""Streaming versions of the checks, each one a restartable query.

Each function starts its queries, runs them until the input available now
is consumed (``Trigger.AvailableNow``, the batch-like mode that still keeps
streaming state and progress) or, with ``available_now=False``, leaves them
running and returns the handles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableaudit.functions import rules as R
from tableaudit.operators import compare
from tableaudit.operators.duplicates import latest_rows
from tableaudit.session import ship_package, stage
from tableaudit.sources import excel


def _run(queries: list[StreamingQuery], available_now: bool) -> list[StreamingQuery]:
    if available_now:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
    return queries


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")


def missing_value_check(
    rows: DataFrame, column: str, out: str, counts_out: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Append rows whose ``column`` is NULL to ``out`` and keep running counts in ``counts_out``.

    No watermark is used: a late row is still a row to check, and the only
    state is the two running totals.
    """
    bad = R.missing(F.col(column))
    appended = _writer(rows.where(bad), f"{checkpoint}/rows", available_now).format("parquet").outputMode("append").start(out)
    totals = rows.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(bad).alias("violation_rows"))

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_out)

    counted = _writer(totals, f"{checkpoint}/counts", available_now).outputMode("complete").foreachBatch(replace).start()
    return _run([appended, counted], available_now)


def read_counts(spark: SparkSession, counts_out: str) -> DataFrame:
    return spark.read.parquet(counts_out)


def daily_violation_counts(
    rows: DataFrame, timestamp: str, column: str, out: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Per UTC day: rows and non-numeric values, updated when late rows arrive.

    The state is one row per day, so it stays small without a watermark,
    and a row arriving days late still updates its own day. Each batch
    rewrites the (small) day table as a whole, which makes a replayed batch
    harmless.
    """
    per_day = rows.groupBy(R.utc_day(timestamp).alias("export_day")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(R.not_numeric(F.col(column))).alias("violation_rows"),
    )

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = _writer(per_day, checkpoint, available_now).outputMode("complete").foreachBatch(replace).start()
    return _run([q], available_now)


def unmatched_key_stream(
    rows: DataFrame,
    reference: DataFrame,
    key: str,
    reference_key: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Append arriving rows whose key has no partner in the fixed ``reference`` table.

    A stream-static anti-join: the distinct reference keys are written once
    when the query starts, each batch joins against that small table, the
    arriving rows are never held in state, and rows with a NULL or
    unparsable key are passed straight through.
    """
    _, ref_key = compare.match_keys(rows, reference, key, reference_key)
    keys = stage(reference.select(ref_key.alias(reference_key)).where(F.col(reference_key).isNotNull()).distinct(), "reference_keys")[0]
    unmatched = compare.key_difference(rows, keys, key, reference_key, "left")
    q = _writer(unmatched, checkpoint, available_now).format("parquet").outputMode("append").start(out)
    return _run([q], available_now)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Versions whose manifest is complete (has its ``_SUCCESS`` marker), ascending."""
    fs, root, jvm = _fs(spark, f"{table}/_manifest")
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def _manifest(spark: SparkSession, table: str, version: int) -> list[Row]:
    """The parts of the table at ``version``, largest first; their number grows with the logarithm of its rows."""
    return spark.read.parquet(f"{table}/_manifest/v={version}").orderBy(F.desc("row_count")).collect()


def _read_parts(spark: SparkSession, table: str, parts: Sequence[str]) -> DataFrame:
    return spark.read.parquet(*[f"{table}/{p}" for p in parts])


def current_state_table(
    rows: DataFrame,
    key: str,
    timestamp: str,
    tie_break: Sequence[str],
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Upsert each batch into a current-state table keyed by ``key``; the newest row wins.

    A batch is reduced to its best row per key and written as a part of its
    own, ``<table>/v=<version>``. Parts less than twice as large as what is
    being written are merged with it, so each part is at least twice as large as the next:
    a small batch leaves the large parts alone, a reader merges few parts,
    and a row is rewritten a logarithmic number of times in all. A manifest
    ``<table>/_manifest/v=<version>`` then names the parts. Readers follow
    the newest complete manifest, so a stop at any moment leaves the
    previous state readable. The winner is a pure function of the rows seen
    (greatest ``timestamp``, then the smallest ``tie_break`` values), so late
    rows never displace newer ones and a replayed batch changes nothing.
    Merged parts stay until the table is compacted (``compact_current_state``).
    """
    tie_break = list(tie_break)

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        # Batch numbers start again with a new checkpoint, so versions have their own.
        committed = _committed_versions(spark, table)
        version = committed[-1] + 1 if committed else 0
        parts = [(r["part"], r["row_count"]) for r in _manifest(spark, table, committed[-1])] if committed else []

        def write(df: DataFrame, part: str) -> int:
            latest_rows(df, key, timestamp, tie_break).write.mode("overwrite").parquet(f"{table}/{part}")
            return _read_parts(spark, table, [part]).count()

        part = f"v={version}"
        size = write(batch, part)
        if parts and not size:
            return
        merge, total = [part], size
        while parts and parts[-1][1] < 2 * total:
            older, n = parts.pop()
            merge.append(older)
            total += n
        if len(merge) > 1:
            part = f"merged={version}"
            size = write(_read_parts(spark, table, merge), part)
        manifest = spark.createDataFrame(
            [(p, n, key, timestamp, tie_break) for p, n in [*parts, (part, size)]],
            "part STRING, row_count BIGINT, key STRING, timestamp STRING, tie_break ARRAY<STRING>",
        )
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{table}/_manifest/v={version}")

    q = _writer(rows, checkpoint, available_now).foreachBatch(upsert).start()
    return _run([q], available_now)


def read_current_state(spark: SparkSession, table: str) -> DataFrame:
    """The current-state table as of its newest complete manifest."""
    versions = _committed_versions(spark, table)
    if not versions:
        raise ValueError(f"{table} holds no committed state")
    parts = _manifest(spark, table, versions[-1])
    rows = _read_parts(spark, table, [p["part"] for p in parts])
    by = parts[0]
    return rows if len(parts) == 1 else latest_rows(rows, by["key"], by["timestamp"], by["tie_break"])


def compact_current_state(spark: SparkSession, table: str, out: str) -> None:
    """Write the current state as one plain table at ``out`` (no merged parts)."""
    read_current_state(spark, table).write.mode("overwrite").parquet(out)


def ingest_workbooks(
    spark: SparkSession,
    landing: str,
    names: Sequence[str],
    out: str,
    checkpoint: str,
    files_per_batch: int = 16,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Decode workbooks as they land under ``landing`` and append the decoded rows to ``out``.

    The file source remembers which files it has processed, so a file seen
    again is not decoded twice and a restart resumes after the last
    committed batch. ``out`` holds status and record rows; read it with
    ``sources.excel.records`` and ``sources.excel.quarantine``.
    """
    ship_package(spark)
    files = (
        spark.readStream.format("binaryFile")
        .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing)
        .select(relative_path(F.col("path"), landing).alias("file_name"), "content")
    )
    decoded = files.mapInArrow(*_decoder(names))
    q = _writer(decoded, checkpoint, available_now).format("parquet").outputMode("append").start(out)
    return _run([q], available_now)


def relative_path(path, root: str):
    """A file URI made relative to ``root`` (both with or without a ``file:`` scheme)."""
    bare = F.regexp_replace(path, r"^file:(//)?", "")
    prefix = root[len("file:"):] if root.startswith("file:") else root
    prefix = prefix.rstrip("/") + "/"
    return F.when(bare.startswith(prefix), F.substring(bare, len(prefix) + 1, 1 << 30)).otherwise(path)


def _decoder(names: Sequence[str]):
    run, schema = excel._decoder(list(names), "file_name", "content")
    return run, schema
