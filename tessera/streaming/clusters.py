"""Cluster centres kept up to date while articles land.

A summary of fixed size (weighted means of similar articles) stands for all earlier articles.
Each batch adds its own articles to it and finds the centres anew from the summary, so the
result hardly depends on the order of arrival. Repeated articles are told by their ids, which
the stream keeps as state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import tfidf as tf_ops
from tessera.operators.summaries import centres_of_summary, summarize
from tessera.streaming.io import batch_before, batch_folder, run_to_end, write_batch


def start_clusters(
    articles: DataFrame, idf: DataFrame, sink: str, checkpoint: str, k: int = 3, available_now: bool = True, interval: str = "1 second"
):
    """Publish ``k`` centres (``cluster, centre``) to ``sink/centres/batch_id=<n>`` after each batch of ``articles`` (``id, text``).

    Features are TF-IDF weights by the table ``idf``. Rows with the same id are copies.
    """
    summaries, published = os.path.join(sink, "summary"), os.path.join(sink, "centres")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        features = tf_ops.dense_weights(tf_ops.article_terms(batch), idf)
        summary = summarize(features.select(F.lit(1.0).alias("weight"), F.col("weights").alias("mean")))
        before = batch_before(spark, summaries, batch_id)
        write_batch(summary if before is None else summarize(summary.unionByName(before)), summaries, batch_id)
        # A batch of copies only changes nothing, and an empty start has no centres yet.
        write_batch(centres_of_summary(spark.read.parquet(batch_folder(summaries, batch_id)), k), published, batch_id)

    writer = articles.select("id", "text").dropDuplicates(["id"]).writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run_to_end(writer) if available_now else writer.trigger(processingTime=interval).start()
