"""Session-level helpers: the shared work folder, staged tables and code for Python workers.

Jobs that save evidence or cut lineage write below the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a private temporary folder; on a cluster the setting is required.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for local sessions if missing."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tableaudit-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder, for job outputs and staging."""
    return "/".join([checkpoint_dir(spark), "tableaudit", *parts])


def stage(df: DataFrame, name: str = "stage") -> tuple[DataFrame, str]:
    """Write ``df`` once as Parquet below the shared folder; return it read back, and the folder.

    The read-back frame has no lineage beyond the written files, so a lost
    executor recomputes nothing upstream, and the plan runs exactly once.
    The optimizer knows the size of the written files, so a join with a
    small staged table is a broadcast and one with a large table is not.
    """
    spark = df.sparkSession
    path = work_path(spark, "stages", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path), path


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """``stage`` without the folder name."""
    return stage(df, name)[0]


def remove_stage(spark: SparkSession, path: str) -> None:
    """Delete a folder written by ``stage`` in this run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tableaudit`` importable by Python workers (once per application).

    Work that runs Python on executors (the workbook decoder) refers to this
    package's functions. A zip of the package is written to the shared work
    folder, which may be on any file system Spark can write to, and added
    with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _dirs, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    path = sc._jvm.org.apache.hadoop.fs.Path(work_path(spark, "python", sc.applicationId, "tableaudit.zip"))
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    out.write(bytearray(packed.getvalue()))
    out.close()
    sc.addPyFile(fs.makeQualified(path).toString())
    _SHIPPED.add(sc.applicationId)
