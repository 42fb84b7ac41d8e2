"""Streaming first-match tagging: emit each matched message once, keep live term counters.

Each message is tagged with the first watch term (list order) its text contains.

* A running aggregate keeps the earliest delivery of every ``tweet_id`` and the times of
  the first and last micro-batch that brought it. If they are equal, the message is new,
  and the earliest delivery in that batch decides; later deliveries emit nothing.
* Matched messages go to one folder per micro-batch, so a replayed batch rewrites its own.
* Counters add each batch's newly matched messages to the previously published
  table and republish the whole zero-filled table; outputs are per-batch folders,
  so replaying a batch rewrites the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import messages as m
from tessera.sources.schemas import MESSAGE_DETAIL_FIELDS
from tessera.streaming.io import batch_ids, run_to_end, write_batch

DETAIL_FIELDS = MESSAGE_DETAIL_FIELDS


def with_term(messages: DataFrame, terms: list[str]) -> DataFrame:
    """Add ``hashtag``, the first term contained in the text (null when none)."""
    return messages.withColumn("hashtag", m.first_contained(F.col("text"), terms))


def tag(messages: DataFrame, terms: list[str]) -> DataFrame:
    """Add ``hashtag`` and keep matched messages only."""
    return with_term(messages, terms).where(F.col("hashtag").isNotNull())


def first_deliveries(messages: DataFrame, terms: list[str]) -> DataFrame:
    """Streaming ``(tweet_id, first, since, until)``: each message's first delivery, in update mode.

    ``first`` holds ``(detail, hashtag)`` of the earliest delivery, both null if it matches
    no term, which keeps the state small. ``since`` and ``until`` are the times of the first
    and last micro-batch that brought the message; :func:`newly_seen` compares them.
    """
    detail = F.when(F.col("hashtag").isNotNull(), F.struct(*DETAIL_FIELDS))
    rows = with_term(messages, terms).select(
        "tweet_id", "received_at", F.struct(detail.alias("detail"), "hashtag").alias("first"), F.current_timestamp().alias("now")
    )
    return rows.groupBy("tweet_id").agg(
        F.min_by("first", "received_at").alias("first"), F.min("now").alias("since"), F.max("now").alias("until")
    )


def newly_seen(batch: DataFrame) -> DataFrame:
    """``(tweet_id, detail, hashtag)`` of the matched messages that no earlier micro-batch had."""
    fresh = batch.where((F.col("since") == F.col("until")) & F.col("first.hashtag").isNotNull())
    return fresh.select("tweet_id", "first.detail", "first.hashtag")


def start_tagged(
    messages: DataFrame,
    terms: list[str],
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 second",
):
    """Write each newly matched message, whole, with its term, to ``sink/batch_id=<n>``."""
    writer = (
        first_deliveries(messages, terms)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(newly_seen(batch), sink, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return run_to_end(writer) if available_now else writer.trigger(processingTime=interval).start()


def _previous_counters(spark, counters: str, batch_id: int, terms: DataFrame) -> DataFrame:
    earlier = [b for b in batch_ids(spark, counters) if b < batch_id]
    if not earlier:
        return terms.select("position", "term", F.lit(0).cast("long").alias("count"))
    return spark.read.parquet(f"{counters}/batch_id={earlier[-1]}").select("position", "term", "count")


def start_counters(
    messages: DataFrame,
    terms: DataFrame,
    term_list: list[str],
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 second",
    tagged_sink: str | None = None,
):
    """Publish the full zero-filled counter table into ``sink/batch_id=<n>`` after each batch.

    Each batch adds its newly matched messages to the table published for the batch
    before it; both the counters and (with ``tagged_sink``) the matched messages are
    written to per-batch folders, so a replayed batch rewrites the same output.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        matched = newly_seen(batch).persist()
        try:
            if tagged_sink is not None:
                write_batch(matched, tagged_sink, batch_id)
            fresh = matched.groupBy(F.col("hashtag").alias("term")).agg(F.count(F.lit(1)).alias("fresh"))
            before = _previous_counters(spark, sink, batch_id, terms)
            full = before.join(F.broadcast(fresh), "term", "left").select(
                "position", "term", (F.col("count") + F.coalesce(F.col("fresh"), F.lit(0))).cast("long").alias("count")
            )
            write_batch(full, sink, batch_id)
        finally:
            matched.unpersist()

    writer = (
        first_deliveries(messages, term_list)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return run_to_end(writer) if available_now else writer.trigger(processingTime=interval).start()
