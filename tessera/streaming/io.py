"""Stream sources and idempotent per-batch sinks shared by the streaming jobs.

Sources are folders where files land over time (Parquet by default); Spark's file
source records which files each micro-batch took in the checkpoint, so a restarted
query resumes exactly where it stopped.

Sinks written from ``foreachBatch`` put each micro-batch's output in its own
``batch_id=<n>`` folder, which appears only once it is complete. A batch that is
replayed after a failure keeps what it has published and adds what is missing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    path_glob: str | None = None,
) -> DataFrame:
    """Stream the files landing in ``path``; each micro-batch takes all that arrived unless a limit is given."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.load(path)


def line_stream(spark: SparkSession, path: str | None = None, fmt: str = "text", options: dict | None = None) -> DataFrame:
    """Raw text lines as a stream with one ``line`` column.

    By default it reads text files landing in ``path``; any line source Spark
    offers (``fmt="socket"`` with host and port options, for instance) can be
    configured instead.
    """
    reader = spark.readStream.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, str(value))
    frame = reader.load(path) if path is not None else reader.load()
    return frame.select(F.col("value").alias("line"))


def start_preview(df: DataFrame, mode: str = "update", rows: int = 20, checkpoint: str | None = None):
    """Print each micro-batch's first rows to the driver's console, for watching a stream."""
    writer = df.writeStream.format("console").outputMode(mode).option("numRows", str(rows)).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Publish one micro-batch's rows as its own folder, unless an earlier attempt has done so.

    The rows are written aside and moved into place whole. What a failed attempt leaves under
    ``_attempts`` is never read.
    """
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(batch_folder(root, batch_id))
    fs = target.getFileSystem(conf)
    if fs.exists(target):
        return
    attempt = os.path.join(root, "_attempts", f"{batch_id}-{uuid.uuid4().hex[:12]}")
    df.write.format(fmt).save(attempt)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(attempt), target):
        raise OSError(f"can't move {attempt} to {target}")


def read_batches(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """All per-batch folders under ``root`` as one table with a ``batch_id`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the most recent batch folder (the currently published table)."""
    return spark.read.parquet(batch_folder(root, batch_ids(spark, root)[-1]))


def batch_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """What the batch before ``batch_id`` published, or None; a replayed batch finds the same again."""
    earlier = [i for i in batch_ids(spark, root) if i < batch_id]
    return spark.read.parquet(batch_folder(root, earlier[-1])) if earlier else None


def stop_when_drained(query) -> None:
    """Stop a continuous query once everything that has landed is counted; raise its error if it failed."""
    query.processAllAvailable()
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Ids of the ``batch_id=<n>`` folders under ``root`` (empty when it does not exist).

    Listed through the Hadoop file system of the path, so it works on any shared storage.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def resolve_upserts(spark: SparkSession, root: str, key: str, snapshots: str | None = None) -> DataFrame:
    """A keyed table kept as per-batch upserts: the latest row of every key.

    Each batch writes only the keys it changed, so a write costs the batch, not the
    table. When ``snapshots`` holds resolved copies of the table, readers start from
    the latest one and read only the change folders after it (pruned by batch id).
    """
    base_id = None
    if snapshots is not None:
        taken = batch_ids(spark, snapshots)
        base_id = taken[-1] if taken else None
    changes = spark.read.parquet(root)
    value_cols = [c for c in changes.columns if c not in (key, "batch_id")]
    if base_id is not None:
        base = spark.read.parquet(f"{snapshots}/batch_id={base_id}").select(key, *value_cols)
        changes = changes.where(F.col("batch_id") > F.lit(base_id)).unionByName(
            base.withColumn("batch_id", F.lit(base_id))
        )
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def run_to_end(writer, timeout_s: float | None = None):
    """Start a query with an available-now trigger and wait until it has drained its input."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query
