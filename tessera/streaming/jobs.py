"""End-to-end streaming jobs over a landing folder, each returning its published table.

Every job takes the folder where input files land (in arrival order), a work folder
for its checkpoint and sinks, and the watch-list terms where it needs them. Jobs
drain what has landed with an available-now trigger; run again on the same work
folder, a job resumes from its checkpoint and only reads files that arrived since.
For continuous operation call the ``start_*`` functions with
``available_now=False`` and a processing-time trigger instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.plans.corpus import label_articles
from tessera.plans.messages import MAX_WATCH_TERMS
from tessera.session import bounded_rows
from tessera.sources.schemas import ARTICLE_LINES, ARTICLES, LINK_EDGES, RELAY_LINES, TWEETS
from tessera.streaming import clusters, components, hashtags, relay, tagging, top_words, word_weights
from tessera.streaming.io import batch_ids, file_stream, latest_batch, line_stream, resolve_upserts


def _paths(work_dir: str, name: str) -> tuple[str, str]:
    return os.path.join(work_dir, name, "out"), os.path.join(work_dir, name, "checkpoint")


def hashtag_totals_job(spark: SparkSession, landing: str, work_dir: str, snapshot_every: int = 50) -> DataFrame:
    """Running hashtag totals over landed message files; returns the keyed totals table."""
    sink, ck = _paths(work_dir, "totals")
    snapshots = os.path.join(work_dir, "totals", "snapshots")
    hashtags.start_totals(
        file_stream(spark, landing, TWEETS).select("text"), sink, ck, snapshots=snapshots, snapshot_every=snapshot_every
    )
    if not batch_ids(spark, sink):
        return spark.createDataFrame([], TOTALS)
    resolved = resolve_upserts(spark, sink, "hashtag", snapshots)
    return resolved.select("hashtag", F.col("hashtag_count").cast("long"))


def leaderboard_job(spark: SparkSession, landing: str, terms: list[str], work_dir: str, k: int = 10) -> DataFrame:
    """Watch-list top ``k`` republished per batch; returns the leaderboard after the last batch."""
    sink, ck = _paths(work_dir, "leaderboard")
    hashtags.start_leaderboard(file_stream(spark, landing, TWEETS).select("text"), terms, sink, ck, k)
    return _latest_or_empty(spark, sink, "hashtag string, hashtag_count bigint")


def trending_job(spark: SparkSession, landing: str, work_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags of every hour, late messages counted in the hour they were written."""
    sink, ck = _paths(work_dir, "trending")
    hashtags.start_trending(file_stream(spark, landing, TWEETS).select("created_at", "text"), sink, ck, k)
    return _latest_or_empty(spark, sink, "hour timestamp, position int, hashtag string, hashtag_count bigint")


def start_history(spark: SparkSession, landing: str, terms: list[str], work_dir: str, k: int = 10, **options):
    """Start the continuous monitor that keeps every day's board; stop it with ``io.stop_when_drained``."""
    sink, ck = _paths(work_dir, "history")
    return hashtags.start_daily_boards(file_stream(spark, landing, TWEETS).select("received_at", "text"), terms, sink, ck, k, **options)


def history(spark: SparkSession, work_dir: str) -> DataFrame:
    """The boards of all days as last published."""
    return _latest_or_empty(spark, _paths(work_dir, "history")[0], "day date, position int, hashtag string, hashtag_count bigint")


def components_job(spark: SparkSession, landing: str, work_dir: str) -> DataFrame:
    """``(component, vertices)``: connected components of all edges landed so far, with their sizes."""
    out, ck = _paths(work_dir, "components")
    components.start_components(file_stream(spark, landing, LINK_EDGES), out, ck)
    return _latest_or_empty(spark, os.path.join(out, "components"), "component bigint, vertices bigint")


def top_words_job(spark: SparkSession, landing: str, work_dir: str, k: int = 10) -> DataFrame:
    """``(position, word, estimate)``: the ``k`` most used words of all messages landed so far."""
    out, ck = _paths(work_dir, "top-words")
    top_words.start_top_words(file_stream(spark, landing, TWEETS).select("text"), out, ck, k)
    return _latest_or_empty(spark, os.path.join(out, "top"), "position int, word string, estimate bigint")


def word_weights_job(spark: SparkSession, landing: str, work_dir: str) -> DataFrame:
    """``(word, df, idf)`` over the newest versions of all articles landed so far."""
    out, ck = _paths(work_dir, "word-weights")
    word_weights.start_word_weights(file_stream(spark, landing, ARTICLE_LINES), out, ck)
    return _latest_or_empty(spark, os.path.join(out, "weights"), "word string, df bigint, idf double")


def clusters_job(spark: SparkSession, landing: str, dirs: DataFrame, idf: DataFrame, work_dir: str, k: int = 3) -> DataFrame:
    """``(cluster, centre)``: centres of all labelled articles landed so far.

    ``dirs`` labels the directories (``corpus, label``). ``idf`` is a stored table of IDF
    weights (``bucket, idf``), since every batch reads it.
    """
    out, ck = _paths(work_dir, "clusters")
    clusters.start_clusters(label_articles(file_stream(spark, landing, ARTICLES), dirs), idf, out, ck, k)
    return _latest_or_empty(spark, os.path.join(out, "centres"), "cluster int, centre array<double>")


def quarantine_job(spark: SparkSession, landing: str, work_dir: str) -> DataFrame:
    """``(reason, skipped)``: relay lines set aside so far; the lines are in ``<work_dir>/quarantine/out/lines``."""
    out, ck = _paths(work_dir, "quarantine")
    relay.start_quarantine(file_stream(spark, landing, RELAY_LINES), out, ck)
    return _latest_or_empty(spark, os.path.join(out, "counts"), "reason string, skipped bigint")


def relay_extract_job(spark: SparkSession, landing: str, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Texts and quarantined lines of landed relay-line files: ``(texts, quarantine)``."""
    out, ck = _paths(work_dir, "relay")
    relay.start_extract(file_stream(spark, landing, RELAY_LINES), out, ck)
    texts = _read_or_empty(spark, os.path.join(out, "texts"), "line_no bigint, text string")
    quarantine = _read_or_empty(spark, os.path.join(out, "quarantine"), "line_no bigint, line string, reason string")
    return texts, quarantine


def hashtag_monitor_job(spark: SparkSession, landing: str, terms: list[str], work_dir: str, k: int = 10) -> DataFrame:
    """Relay lines to watch-list leaderboard: extract texts, count watched hashtags, publish top ``k``."""
    sink, ck = _paths(work_dir, "monitor")
    texts = relay.texts(file_stream(spark, landing, RELAY_LINES))
    hashtags.start_leaderboard(texts, terms, sink, ck, k)
    return _latest_or_empty(spark, sink, "hashtag string, hashtag_count bigint")


def line_monitor_job(
    spark: SparkSession,
    landing: str | None,
    terms: list[str],
    work_dir: str,
    k: int = 10,
    fmt: str = "text",
    options: dict | None = None,
) -> DataFrame:
    """The watch-list leaderboard over raw relay text lines (text files by default)."""
    sink, ck = _paths(work_dir, "line-monitor")
    texts = relay.line_texts(line_stream(spark, landing, fmt, options))
    hashtags.start_leaderboard(texts, terms, sink, ck, k)
    return _latest_or_empty(spark, sink, "hashtag string, hashtag_count bigint")


def tagged_job(spark: SparkSession, landing: str, terms: list[str], work_dir: str) -> DataFrame:
    """Each matched message once, whole, with its term, from landed message files."""
    sink, ck = _paths(work_dir, "tagged")
    tagging.start_tagged(file_stream(spark, landing, TWEETS), terms, sink, ck)
    if not batch_ids(spark, sink):
        return spark.createDataFrame([], TAGGED)
    return spark.read.parquet(sink).drop("batch_id")


def term_counters_job(spark: SparkSession, landing: str, terms: DataFrame, work_dir: str) -> DataFrame:
    """Zero-filled counters of matched messages per term after the last batch.

    ``terms`` is the watch list as ``(position, term)``.
    """
    sink, ck = _paths(work_dir, "counters")
    term_list = _terms(terms)
    tagging.start_counters(file_stream(spark, landing, TWEETS), terms, term_list, sink, ck)
    empty = terms.select("position", "term", F.lit(0).cast("long").alias("count"))
    published = _latest_or_none(spark, sink)
    return published if published is not None else empty


def live_term_counters_job(spark: SparkSession, landing: str, terms: DataFrame, work_dir: str) -> DataFrame:
    """One stream that emits each matched message once and keeps live per-term counters.

    Matched messages land in ``<work_dir>/live/tagged/batch_id=<n>``; the counters
    after the last batch are returned.
    """
    sink, ck = _paths(work_dir, "live")
    tagged = os.path.join(work_dir, "live", "tagged")
    tagging.start_counters(file_stream(spark, landing, TWEETS), terms, _terms(terms), sink, ck, tagged_sink=tagged)
    published = _latest_or_none(spark, sink)
    return published if published is not None else terms.select("position", "term", F.lit(0).cast("long").alias("count"))


TOTALS = "hashtag string, hashtag_count bigint"
TAGGED = StructType(
    [
        StructField("tweet_id", LongType()),
        StructField("detail", StructType([f for f in TWEETS.fields if f.name in tagging.DETAIL_FIELDS])),
        StructField("hashtag", StringType()),
    ]
)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of per-batch folders under ``path``, or an empty table before the first batch."""
    if not batch_ids(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


def _terms(terms: DataFrame) -> list[str]:
    """A watch list's terms in position order; the list is checked to be configuration-sized."""
    return [r["term"] for r in bounded_rows(terms.orderBy("position"), MAX_WATCH_TERMS, "watch list")]


def _latest_or_none(spark: SparkSession, root: str):
    """The latest published batch, or None before the first."""
    return latest_batch(spark, root) if batch_ids(spark, root) else None


def _latest_or_empty(spark: SparkSession, root: str, schema: str) -> DataFrame:
    found = _latest_or_none(spark, root)
    return found if found is not None else spark.createDataFrame([], schema)
