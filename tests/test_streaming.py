"""Streaming checks restart from their checkpoints without losing or doubling rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tableaudit import streaming

SCHEMA = "id string, address_id string, exported_at timestamp"
T0 = dt.datetime(2026, 3, 1, 10, 0)


def _batches():
    # Made-up site rows; the second batch holds a late row for the first day.
    first = [("1", None, T0), ("2", "12", T0), ("3", "7", T0 + dt.timedelta(days=1)), ("3", "7", T0 + dt.timedelta(days=1))]
    second = [("4", None, T0 + dt.timedelta(days=2)), ("5", "x", T0), ("1", "99", T0 + dt.timedelta(days=3)), (None, None, T0)]
    return first, second


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, landing):
    return spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(landing)


def test_checks_survive_a_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    first, second = _batches()
    site_ref = spark.createDataFrame([(1,), (2,), (4,)], "id bigint")

    def run():
        streaming.missing_value_check(_stream(spark, landing), "address_id", f"{scratch}/rows", f"{scratch}/counts", f"{scratch}/cp1")
        streaming.daily_violation_counts(_stream(spark, landing), "exported_at", "address_id", f"{scratch}/days", f"{scratch}/cp2")
        streaming.unmatched_key_stream(_stream(spark, landing), site_ref, "id", "id", f"{scratch}/unmatched", f"{scratch}/cp3")
        streaming.current_state_table(_stream(spark, landing), "id", "exported_at", ["id", "address_id"], f"{scratch}/current", f"{scratch}/cp4")

    _land(spark, first, landing, "a")
    run()
    run()  # a rerun with nothing new changes nothing
    _land(spark, second, landing, "b")
    run()
    rows = first + second
    assert spark.read.parquet(f"{scratch}/rows").count() == sum(1 for r in rows if r[1] is None)
    c = streaming.read_counts(spark, f"{scratch}/counts").first()
    assert (c["total_rows"], c["violation_rows"]) == (len(rows), sum(1 for r in rows if r[1] is None))
    days = {r["export_day"].isoformat(): (r["total_rows"], r["violation_rows"]) for r in spark.read.parquet(f"{scratch}/days").collect()}
    assert days == {"2026-03-01": (4, 1), "2026-03-02": (2, 2), "2026-03-03": (1, 0), "2026-03-04": (1, 0)}
    unmatched = sorted((r["DR1_id"] or "") for r in spark.read.parquet(f"{scratch}/unmatched").collect())
    assert unmatched == ["", "3", "3", "5"]
    current = {r["id"]: (r["address_id"], r["exported_at"]) for r in streaming.read_current_state(spark, f"{scratch}/current").collect()}
    assert current == {"1": ("99", T0 + dt.timedelta(days=3)), "2": ("12", T0), "3": ("7", T0 + dt.timedelta(days=1)),
                       "4": (None, T0 + dt.timedelta(days=2)), "5": ("x", T0)}


def test_upsert_ignores_late_rows(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, [("1", "new", T0 + dt.timedelta(days=5))], landing, "a")
    streaming.current_state_table(_stream(spark, landing), "id", "exported_at", ["id", "address_id"], f"{scratch}/cur", f"{scratch}/cp")
    _land(spark, [("1", "old", T0), ("1", "aaa", T0 + dt.timedelta(days=5))], landing, "b")
    streaming.current_state_table(_stream(spark, landing), "id", "exported_at", ["id", "address_id"], f"{scratch}/cur", f"{scratch}/cp")
    got = [tuple(r) for r in streaming.read_current_state(spark, f"{scratch}/cur").select("id", "address_id").collect()]
    assert got == [("1", "aaa")]
    streaming.compact_current_state(spark, f"{scratch}/cur", f"{scratch}/compact")
    assert spark.read.parquet(f"{scratch}/compact").where(F.col("id") == "1").count() == 1


def test_half_written_batch_is_invisible(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, [("1", "a", T0), ("2", "b", T0)], landing, "a")
    streaming.current_state_table(_stream(spark, landing), "id", "exported_at", ["id", "address_id"], f"{scratch}/cur", f"{scratch}/cp")
    # A later version folder without a manifest, as a stop in the middle of a batch would leave it.
    spark.createDataFrame([("1", "zzz", T0 + dt.timedelta(days=9), 0)], "id string, address_id string, exported_at timestamp, bucket int").write.partitionBy("bucket").parquet(f"{scratch}/cur/v=99")
    got = sorted(tuple(r) for r in streaming.read_current_state(spark, f"{scratch}/cur").select("id", "address_id").collect())
    assert got == [("1", "a"), ("2", "b")]


def test_new_checkpoint_on_an_existing_table_keeps_all_rows(spark, scratch):
    schema = "id string, v string, at timestamp"
    for run, (key, day) in enumerate([("a", 1), ("b", 2), ("a", 3)]):
        row = spark.sql(f"select '{key}' id, '{run}' v, timestamp'2026-01-0{day} 00:00:00' at")
        row.write.parquet(f"{scratch}/in{run}")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in{run}")
        streaming.current_state_table(stream, "id", "at", ["v"], f"{scratch}/table", f"{scratch}/checkpoint{run}")
    found = streaming.read_current_state(spark, f"{scratch}/table").select("id", "v").collect()
    assert sorted(map(tuple, found)) == [("a", "2"), ("b", "1")]


def test_small_batch_writes_only_its_own_rows(spark, scratch):
    schema = "id string, v int, at timestamp"
    for run, n in enumerate([1000, 3, 2]):
        at = f"timestamp'2026-01-0{run + 1} 00:00:00' at"
        spark.range(n).selectExpr("cast(id as string) id", f"{run} v", at).write.parquet(f"{scratch}/in{run}")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in{run}")
        streaming.current_state_table(stream, "id", "at", ["v"], f"{scratch}/table", f"{scratch}/checkpoint{run}")
    parts = spark.read.parquet(f"{scratch}/table/_manifest/v=2").collect()
    # The third batch is merged with the second, whose size is like its own; the first part is left alone.
    assert {p["part"]: p["row_count"] for p in parts} == {"v=0": 1000, "merged=2": 3}
    found = streaming.read_current_state(spark, f"{scratch}/table").groupBy("v").count().collect()
    assert {r["v"]: r["count"] for r in found} == {0: 997, 1: 1, 2: 2}
