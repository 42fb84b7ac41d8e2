"""Follow links from parent to parent up to the root, for chains of any length.

Every row looks up where its current stop leads and jumps there, so the distance covered
doubles in each round and a chain of a million links takes about 20 rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def roots_of(links: DataFrame) -> DataFrame:
    """``(id, root, depth)`` for each row of ``links`` (``id, parent``, one row an id, no nulls).

    A root is a parent without a row of its own; ``depth`` counts the steps to it. Rows whose
    parents run in a circle have no root and are left out.
    """
    # Each round's rows are stored, so that the children of a very popular parent can be split in the join.
    links = cut_lineage(links.select("id", "parent"))
    inner = links.select(F.col("id").alias("parent"), F.lit(False).alias("ended"))
    first = links.join(inner, "parent", "left")
    jumps = cut_lineage(first.select("id", F.col("parent").alias("stop"), F.lit(1).alias("depth"), F.coalesce("ended", F.lit(True)).alias("ended")))
    settled, moving = jumps.where("ended"), jumps.where("NOT ended")
    while not moving.isEmpty():
        ahead = settled.unionByName(moving).select(
            F.col("id").alias("stop"), F.col("stop").alias("next"), F.col("depth").alias("further"), F.col("ended").alias("arrived")
        )
        jumped = moving.join(ahead, "stop").select(
            "id", F.col("next").alias("stop"), (F.col("depth") + F.col("further")).alias("depth"), F.col("arrived").alias("ended")
        )
        jumped = cut_lineage(jumped)
        arrived = jumped.where("ended")
        # Each round settles all rows up to twice the depth. If it settles none, the rest runs in circles.
        if arrived.isEmpty():
            break
        settled, moving = settled.unionByName(arrived), jumped.where("NOT ended")
    return settled.select("id", F.col("stop").alias("root"), "depth")
