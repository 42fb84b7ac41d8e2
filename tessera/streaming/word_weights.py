"""Document frequencies and IDF weights of all words, kept up to date as article lines land.

Each batch stores the newest version of the articles it changed, as line number and distinct
words. A newer version takes back what the one before it counted, so only the articles of the
batch are looked up and no text is read twice. Folders are written per batch and read up to
the batch before, so a replayed batch comes to the same result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.article_lines import parse_article_lines
from tessera.functions.text import without_stop_words, words
from tessera.session import cut_lineage
from tessera.streaming.io import batch_before, batch_folder, batch_ids, run_to_end, write_batch


def newest_versions(lines: DataFrame) -> DataFrame:
    """``(id, line_no, words)``: the distinct words of each article's newest version in ``lines``."""
    parsed = parse_article_lines(lines).where("reason IS NULL")
    listed = F.array_distinct(without_stop_words(words(F.col("text"))))
    versions = parsed.select("id", F.struct("line_no", listed.alias("words")).alias("version"))
    return versions.groupBy("id").agg(F.max_by("version", "version.line_no").alias("version")).select("id", "version.*")


def _stored(spark: SparkSession, versions: str, batch_id: int) -> DataFrame:
    folders = [batch_folder(versions, b) for b in batch_ids(spark, versions) if b < batch_id]
    return spark.read.parquet(*folders) if folders else spark.createDataFrame([], "id string, line_no bigint, words array<string>")


def changes(fresh: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The versions of ``fresh`` that are newer than all ``stored`` ones, and what they change.

    The changes are ``(word, df)``; the row without a word counts new articles.
    """
    before = stored.join(fresh.select("id"), "id", "left_semi").groupBy("id").agg(F.max_by(F.struct("line_no", "words"), "line_no").alias("old"))
    newer = cut_lineage(fresh.join(before, "id", "left").where("old IS NULL OR line_no > old.line_no"))
    steps = newer.select(F.explode("words").alias("word"), F.lit(1).alias("step"))
    steps = steps.unionByName(newer.select(F.explode("old.words").alias("word"), F.lit(-1).alias("step")))
    steps = steps.unionByName(newer.where("old IS NULL").select(F.lit(None).cast("string").alias("word"), F.lit(1).alias("step")))
    return newer.select("id", "line_no", "words"), steps.groupBy("word").agg(F.sum("step").alias("df"))


def weights(frequencies: DataFrame) -> DataFrame:
    """``(word, df, idf)`` with ``idf = ln((N + 1) / (df + 1))`` over N articles."""
    n = frequencies.where("word IS NULL").select("df").first()
    idf = F.log((F.lit(float(n["df"] if n else 0)) + 1) / (F.col("df") + 1))
    return frequencies.where("word IS NOT NULL").select("word", "df", idf.alias("idf"))


def start_word_weights(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True, interval: str = "1 second"):
    """Publish all words' weights to ``sink/weights/batch_id=<n>`` after each batch of ``lines`` (``line_no, file, line``)."""
    versions, frequencies, published = (os.path.join(sink, name) for name in ("versions", "frequencies", "weights"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newer, counts = changes(cut_lineage(newest_versions(batch)), _stored(spark, versions, batch_id))
        write_batch(newer, versions, batch_id)
        before = batch_before(spark, frequencies, batch_id)
        if before is not None:
            counts = counts.unionByName(before).groupBy("word").agg(F.sum("df").alias("df"))
        write_batch(counts.where("df > 0"), frequencies, batch_id)
        write_batch(weights(spark.read.parquet(batch_folder(frequencies, batch_id))), published, batch_id)

    writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run_to_end(writer) if available_now else writer.trigger(processingTime=interval).start()
