"""Streaming relay-line extraction: message texts out, bad lines quarantined, never stopping.

Each micro-batch of raw lines is split into texts and quarantined lines with their
reason, both written to per-batch folders (idempotent on replay). A line that is
not JSON, not an object or carries no string ``text`` is quarantined, never fatal.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import messages as m
from tessera.streaming.io import batch_before, batch_folder, run_to_end, write_batch


def texts(lines: DataFrame) -> DataFrame:
    """Streaming ``(line_no, text)`` of lines that carry a message."""
    m.accept_repeated_keys(lines.sparkSession)
    return lines.select("line_no", m.relay_text(F.col("line")).alias("text")).where(F.col("text").isNotNull())


def line_texts(lines: DataFrame) -> DataFrame:
    """Streaming ``(text)`` of raw lines (column ``line``) that carry a message."""
    m.accept_repeated_keys(lines.sparkSession)
    return lines.select(m.relay_text(F.col("line")).alias("text")).where(F.col("text").isNotNull())


def start_extract(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, interval: str = "1 second"):
    """Write texts to ``out_dir/texts`` and reasons to ``out_dir/quarantine`` per batch."""

    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select(
            "line_no",
            "line",
            m.relay_text(F.col("line")).alias("text"),
            m.relay_reason(F.col("line")).alias("reason"),
        ).persist()
        try:
            write_batch(parsed.where(F.col("reason").isNull()).select("line_no", "text"), os.path.join(out_dir, "texts"), batch_id)
            write_batch(
                parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason"),
                os.path.join(out_dir, "quarantine"),
                batch_id,
            )
        finally:
            parsed.unpersist()

    m.accept_repeated_keys(lines.sparkSession)
    writer = lines.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint)
    return run_to_end(writer) if available_now else writer.trigger(processingTime=interval).start()


def start_quarantine(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, interval: str = "1 second"):
    """Set skipped lines aside in ``out_dir/lines`` and publish their number per reason in ``out_dir/counts``.

    The counts after a batch are those before it plus the batch's own, so they never
    count a replayed batch twice.
    """

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = os.path.join(out_dir, "lines")
        write_batch(batch, folder, batch_id)
        counts = spark.read.schema(batch.schema).parquet(batch_folder(folder, batch_id)).groupBy("reason").agg(F.count(F.lit(1)).alias("skipped"))
        before = batch_before(spark, os.path.join(out_dir, "counts"), batch_id)
        if before is not None:
            counts = counts.unionByName(before).groupBy("reason").agg(F.sum("skipped").alias("skipped"))
        write_batch(counts, os.path.join(out_dir, "counts"), batch_id)

    m.accept_repeated_keys(lines.sparkSession)
    skipped = lines.select("line_no", "line", m.relay_reason(F.col("line")).alias("reason")).where(F.col("reason").isNotNull())
    writer = skipped.writeStream.foreachBatch(set_aside).option("checkpointLocation", checkpoint)
    return run_to_end(writer) if available_now else writer.trigger(processingTime=interval).start()
