"""Gapless row numbers within groups, without one task per group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Parts that a group is numbered in; a group of n rows is sorted in parts of about n / 1024.
BLOCKS = 1024


def number_rows(df: DataFrame, groups: list[str], name: str, blocks: int = BLOCKS) -> DataFrame:
    """``df`` with a column ``name`` counting the rows of each group from 0 without gaps.

    Rows are dealt evenly into blocks, numbered within their block, and shifted by the
    size of the group's earlier blocks. So a group holding most rows, or copies of one
    row, is still numbered by many tasks. Null is a group of its own. Which row gets
    which number follows the input's partitions and carries no meaning. The rows are
    checkpointed first, so a recomputed task can't change them: pass narrow rows.
    """
    kept = df.columns
    rows = cut_lineage(df.withColumn("_row", F.monotonically_increasing_id()))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("_row"), F.lit(blocks)))
    earlier = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        rows.groupBy(*groups, "_block")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_block").alias("_b"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift"))
    )
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups], F.col("_block") == F.col("_b"))
    inside = F.row_number().over(Window.partitionBy(*groups, "_block").orderBy("_row")) - 1
    return rows.withColumn("_inside", inside).join(shifts, same).select(*kept, (F.col("_shift") + F.col("_inside")).alias(name))
