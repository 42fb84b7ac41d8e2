"""The most used words of a stream, from a summary whose size never grows.

The summary holds a fixed number of counters (Misra and Gries). A batch's counts are added
to it, then the largest count that no longer fits is subtracted from all that stay. Each
subtraction costs every counter as much as it removes from the total elsewhere, so an
estimate is below the true number by at most the stream's words / (counters + 1).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.messages import ANY_WHITE_SPACE
from tessera.functions.text import without_stop_words, words
from tessera.streaming.io import batch_before, batch_folder, run_to_end, write_batch

#: Estimates are then within a two-thousandth of all words.
COUNTERS = 2_000


def message_words(text: Column) -> Column:
    """The words of a message without its links and without stop words."""
    pieces = F.split(F.coalesce(text, F.lit("")), ANY_WHITE_SPACE)
    kept = F.filter(pieces, lambda p: ~(p.startswith("http://") | p.startswith("https://")))
    return without_stop_words(words(F.array_join(kept, " ")))


def add_counts(summary: DataFrame | None, counts: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``(word, estimate)``: the ``counters`` largest after ``counts`` joined the ``summary``, lowered to make room."""
    if summary is not None:
        counts = counts.unionByName(summary.select("word", "estimate")).groupBy("word").agg(F.sum("estimate").alias("estimate"))
    largest = counts.orderBy(F.desc("estimate"), "word").limit(counters + 1)
    everything = Window.orderBy(F.desc("estimate"), "word")
    ranked = largest.withColumn("place", F.row_number().over(everything))
    surplus = F.max(F.when(F.col("place") > counters, F.col("estimate"))).over(Window.partitionBy(F.lit(0)))
    lowered = ranked.withColumn("estimate", F.col("estimate") - F.coalesce(surplus, F.lit(0)))
    return lowered.where(F.col("place") <= counters).select("word", "estimate")


def top_words(summary: DataFrame, k: int) -> DataFrame:
    """``(position, word, estimate)`` of the ``k`` largest estimates, ties to the smaller word."""
    position = F.row_number().over(Window.orderBy(F.desc("estimate"), "word"))
    return summary.orderBy(F.desc("estimate"), "word").limit(k).select(position.alias("position"), "word", "estimate")


def start_top_words(texts: DataFrame, sink: str, checkpoint: str, k: int = 10, counters: int = COUNTERS, available_now: bool = True, interval: str = "1 second"):
    """Publish the ``k`` most used words to ``sink/top/batch_id=<n>`` after each batch with data.

    ``texts`` has a column ``text``. The summary after each batch lies in ``sink/summary``; a
    replayed batch starts again from the one before it.
    """
    if counters < k:
        raise ValueError("there must be a counter for each word of the list")
    summary, top = os.path.join(sink, "summary"), os.path.join(sink, "top")

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select(F.explode(message_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("estimate"))
        write_batch(add_counts(batch_before(batch.sparkSession, summary, batch_id), counts, counters), summary, batch_id)
        write_batch(top_words(batch.sparkSession.read.parquet(batch_folder(summary, batch_id)), k), top, batch_id)

    writer = texts.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run_to_end(writer) if available_now else writer.trigger(processingTime=interval).start()
