"""Streaming hashtag totals and the watch-list leaderboard.

* Running totals count every hashtag occurrence since the start; state never
  expires, so it grows with the hashtag vocabulary (the RocksDB state store keeps
  it off-heap). Each batch upserts only the changed totals (update mode).
* Hourly trends count by the hour a message was written, so late messages correct it.
* The daily history keeps the board that each day ended with.
* The leaderboard filters tokens to the watch list before aggregating, so its
  state holds at most one row per watched term, and republishes the top ``k``
  after each batch with data (complete mode over that bounded state).

Both accept any streaming DataFrame with a ``text`` column, so they run the same
over message tables or over text extracted from relay lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import messages as m
from tessera.streaming.io import batch_before, batch_folder, resolve_upserts, run_to_end, write_batch


def hashtag_stream(texts: DataFrame) -> DataFrame:
    """One row per hashtag token of each arriving message."""
    return texts.select(F.explode(m.hashtags(F.col("text"))).alias("hashtag"))


def running_totals(texts: DataFrame) -> DataFrame:
    """Streaming ``(hashtag, hashtag_count)`` totals that never expire."""
    return hashtag_stream(texts).groupBy("hashtag").agg(F.count(F.lit(1)).alias("hashtag_count"))


def start_totals(
    texts: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 second",
    snapshots: str | None = None,
    snapshot_every: int = 50,
):
    """Keep running totals and upsert the changed keys into ``sink`` after each batch.

    With ``snapshots`` set, every ``snapshot_every`` batches the resolved table is
    also written there, so readers never scan more than that many change folders
    on top of one snapshot. Both writes are idempotent per batch id.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)
        if snapshots is not None and batch_id % snapshot_every == snapshot_every - 1:
            spark = batch.sparkSession
            write_batch(resolve_upserts(spark, sink, "hashtag", snapshots), snapshots, batch_id)

    writer = (
        running_totals(texts)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    return run_to_end(writer) if available_now else writer.trigger(processingTime=interval).start()


def watched_hashtags(text: Column, terms: list[str]) -> Column:
    """Hashtag tokens of a message that equal a term, repeats kept."""
    return m.only_listed(m.hashtags(text), terms)


def leaderboard_stream(texts: DataFrame, terms: list[str]) -> DataFrame:
    """Streaming totals of hashtags exactly equal to a watch-list term."""
    tags = texts.select(F.explode(watched_hashtags(F.col("text"), terms)).alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("hashtag_count"))


def top_k(counts: DataFrame, k: int) -> DataFrame:
    return counts.orderBy(F.desc("hashtag_count"), F.asc("hashtag")).limit(k)


def start_leaderboard(texts: DataFrame, terms: list[str], sink: str, checkpoint: str, k: int = 10, available_now: bool = True, interval: str = "1 second"):
    """Republish the watch-list top ``k`` into ``sink/batch_id=<n>`` after every batch with data."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(top_k(batch, k), sink, batch_id)

    writer = (
        leaderboard_stream(texts, terms)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return run_to_end(writer) if available_now else writer.trigger(processingTime=interval).start()


def hour_of(time: Column) -> Column:
    """Start of the UTC hour, whatever the session's time zone."""
    seconds = F.unix_seconds(time)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def day_of(time: Column) -> Column:
    """The UTC date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def top_per_hour(counts: DataFrame, k: int) -> DataFrame:
    """``(hour, position, hashtag, hashtag_count)``: the ``k`` highest counts of every hour."""
    position = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("hashtag_count"), "hashtag"))
    ranked = counts.withColumn("position", position).where(F.col("position") <= k)
    return ranked.select("hour", "position", "hashtag", "hashtag_count")


def start_trending(messages: DataFrame, sink: str, checkpoint: str, k: int = 10, available_now: bool = True, interval: str = "1 second"):
    """Keep the ``k`` most used hashtags of every hour in ``sink/batch_id=<n>``, corrected after each batch.

    ``messages`` has ``created_at`` and ``text``. Counts only grow, so a hashtag can enter
    an hour's list only in a batch that counts it: the new lists follow from the lists
    before and the counts that changed. No message is too late, so state is never dropped.
    """

    def publish(changed: DataFrame, batch_id: int) -> None:
        before = batch_before(changed.sparkSession, sink, batch_id)
        if before is not None:
            changed = changed.unionByName(before.drop("position")).groupBy("hour", "hashtag").agg(F.max("hashtag_count").alias("hashtag_count"))
        write_batch(top_per_hour(changed, k), sink, batch_id)

    tags = messages.select(hour_of(F.col("created_at")).alias("hour"), F.explode(m.hashtags(F.col("text"))).alias("hashtag"))
    counts = tags.groupBy("hour", "hashtag").agg(F.count(F.lit(1)).alias("hashtag_count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run_to_end(writer) if available_now else writer.trigger(processingTime=interval).start()


def daily_boards(daily: DataFrame, k: int) -> DataFrame:
    """``(day, position, hashtag, hashtag_count)``: the top ``k`` of the totals that each day ended with.

    ``daily`` holds occurrences as ``(day, hashtag, n)``; a row without a hashtag marks a
    day that brought messages. A total stands until the hashtag's next day, so it is
    copied to the days between, at most one row for each day and hashtag.
    """
    days = daily.select("day").distinct()
    by_day = Window.partitionBy("hashtag").orderBy("day")
    totals = daily.where("hashtag IS NOT NULL").select(
        "hashtag", F.col("day").alias("since"), F.sum("n").over(by_day).alias("hashtag_count"), F.lead("day").over(by_day).alias("next")
    )
    last = days.agg(F.max("day")).first()[0]
    until = F.coalesce(F.date_sub("next", 1), F.lit(last))
    standing = totals.select(F.explode(F.sequence("since", until)).alias("day"), "hashtag", "hashtag_count").join(days, "day", "left_semi")
    position = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("hashtag_count"), "hashtag"))
    ranked = standing.withColumn("position", position).where(F.col("position") <= k)
    return ranked.select("day", "position", "hashtag", "hashtag_count")


def print_board(board: DataFrame) -> None:
    """Show published boards on the driver's console."""
    board.orderBy("day", "position").show(1000, truncate=False)


def start_daily_boards(
    messages: DataFrame,
    terms: list[str],
    sink: str,
    checkpoint: str,
    k: int = 10,
    available_now: bool = False,
    interval: str = "1 second",
    on_publish: Callable[[DataFrame], None] | None = print_board,
):
    """Keep every day's watch-list top ``k`` in ``sink/batch_id=<n>``, looking for new messages each ``interval``.

    ``messages`` has ``received_at`` and ``text``. State holds one count for each day and
    watched term. A batch passes the boards of its days to ``on_publish``: those of days
    that are over are final, the last day's board may still grow.
    """

    def publish(daily: DataFrame, batch_id: int) -> None:
        before = batch_before(daily.sparkSession, sink, batch_id)
        seen = before.agg(F.max("day")).first()[0] if before is not None else None
        write_batch(daily_boards(daily.persist(), k), sink, batch_id)
        daily.unpersist()
        if on_publish:
            boards = daily.sparkSession.read.parquet(batch_folder(sink, batch_id))
            on_publish(boards if seen is None else boards.where(F.col("day") >= F.lit(seen)))

    tags = F.explode_outer(watched_hashtags(F.col("text"), terms))
    watched = messages.select(day_of(F.col("received_at")).alias("day"), tags.alias("hashtag"))
    daily = watched.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    writer = daily.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run_to_end(writer) if available_now else writer.trigger(processingTime=interval).start()
