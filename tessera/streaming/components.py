"""Connected components of a growing graph: each batch of edges merges only what it joins.

The component of every vertex is kept in a table. A batch looks up its own vertices there,
finds which components its edges join, and relabels those. Earlier edges are never read
again. Each batch writes a folder of its own and starts from the one before, so a replayed
batch rewrites the same result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import clean_edges, connected_components, edge_vertices
from tessera.session import cut_lineage
from tessera.streaming.io import batch_before, batch_folder, run_to_end, write_batch


def join_components(known: DataFrame | None, edges: DataFrame) -> DataFrame:
    """``(id, component)`` after ``edges`` (``src, dst``) landed, from the components ``known`` before.

    A component is named by its smallest vertex.
    """
    edges = cut_lineage(edges)
    touched = edge_vertices(edges)
    if known is None:
        return connected_components(touched, edges)
    # Stored, so that the edges of a very busy vertex can be split in the joins.
    labels = cut_lineage(touched.join(known, "id", "left").select("id", F.coalesce("component", "id").alias("component")))
    lifted = edges
    for end in ("src", "dst"):
        lifted = lifted.join(labels.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component")), end)
    lifted = lifted.select(F.col("src_component").alias("src"), F.col("dst_component").alias("dst")).where("src != dst")
    lifted = cut_lineage(lifted.distinct())
    merged = connected_components(edge_vertices(lifted), lifted).where("id != component")
    merged = cut_lineage(merged.select(F.col("id").alias("component"), F.col("component").alias("joined")))
    fresh = labels.join(known, "id", "left_anti")
    everyone = known.select("id", "component").unionByName(fresh)
    return everyone.join(merged, "component", "left").select("id", F.coalesce("joined", "component").alias("component"))


def sizes(components: DataFrame) -> DataFrame:
    """``(component, vertices)``: the number of vertices of every component."""
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))


def start_components(edges: DataFrame, sink: str, checkpoint: str, available_now: bool = True, interval: str = "1 second"):
    """Keep ``sink/vertices`` and ``sink/components`` up to date as edges (``source, target``) arrive.

    Each batch with data writes ``batch_id=<n>`` in both: every vertex with its component, and
    every component with its size. Null ends, self-loops, repeats and direction don't matter.
    """
    vertices, published = os.path.join(sink, "vertices"), os.path.join(sink, "components")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(join_components(batch_before(spark, vertices, batch_id), clean_edges(batch).toDF("src", "dst")), vertices, batch_id)
        write_batch(sizes(spark.read.parquet(batch_folder(vertices, batch_id))), published, batch_id)

    writer = edges.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run_to_end(writer) if available_now else writer.trigger(processingTime=interval).start()
