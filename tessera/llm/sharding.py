"""Shards by jump consistent hashing: a key and the number of shards decide, no table is kept.

When shards are appended, only the rows that the new shards take change place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.numbering import number_rows
from tessera.sources.tables import read_table

SHARDS = 24
#: Bytes that storing a row costs besides its text.
ROW_BYTES = 8

#: Multiplier of the 64-bit linear congruential generator that the jumps are drawn from.
_MULTIPLIER = 2862933555777941757


def jumps(key: Column, shards: int) -> Column:
    """``struct(at, next)``: the last bucket below ``shards`` that ``key`` jumps to, and the jump after it.

    The key moves through ever higher buckets, each jump drawn from a generator seeded
    with the key, and stays where the next jump would leave the range. Draws are decimals
    modulo 2**64, since long arithmetic fails on overflow. Steps are nested in two levels
    so that a row runs about the square root of ``shards`` of them at most, most of them idle.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    word = F.lit(str(2**64)).cast("decimal(20,0)")
    state = key.cast("decimal(20,0)")
    start = F.struct(
        F.when(state < 0, state + word).otherwise(state).cast("decimal(20,0)").alias("draw"),
        F.lit(-1).cast("long").alias("at"),
        F.lit(0).cast("long").alias("next"),
    )

    def step(s: Column, _: Column) -> Column:
        drawn = ((s["draw"] * F.lit(_MULTIPLIER).cast("decimal(19,0)") + F.lit(1).cast("decimal(1,0)")) % word).cast("decimal(20,0)")
        moved = F.struct(drawn.alias("draw"), s["next"].alias("at"), s["next"].alias("next"))
        # The upper 31 bits of the draw, as a chance in (0, 1], decide how far the key jumps.
        chance = F.lit(float(2**31)) / (F.floor(moved["draw"] / F.lit(2**33).cast("decimal(10,0)")).cast("double") + 1)
        ahead = F.floor((moved["at"] + 1) * chance).cast("long")
        return F.when(s["next"] < shards, F.struct(moved["draw"].alias("draw"), moved["at"].alias("at"), ahead.alias("next"))).otherwise(s)

    width = int(shards**0.5) + 1
    inner = F.sequence(F.lit(1), F.lit(width))
    end = F.aggregate(
        F.sequence(F.lit(1), F.lit(-(-shards // width))),
        start,
        lambda s, _: F.when(s["next"] < shards, F.aggregate(inner, s, step)).otherwise(s),
    )
    return F.struct(end["at"].alias("at"), end["next"].alias("next"))


def assign_shards(df: DataFrame, key_col: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``grown_shard``, the shard if one more is appended.

    Integer keys are used as they are, others by their 64-bit hash. Equal keys share a
    shard; null keys go where key 0 goes. Columns of those names are replaced.
    """
    kind = df.schema[key_col].dataType.typeName()
    key = F.col(key_col) if kind in ("long", "integer", "short", "byte") else F.when(F.col(key_col).isNotNull(), F.xxhash64(key_col))
    jump = jumps(F.coalesce(key.cast("long"), F.lit(0).cast("long")), shards)
    plain = df.drop("shard", "grown_shard")
    return plain.withColumn("_jump", jump).select(
        *plain.columns,
        F.col("_jump.at").cast("int").alias("shard"),
        F.when(F.col("_jump.next") == shards, F.lit(shards)).otherwise(F.col("_jump.at")).cast("int").alias("grown_shard"),
    )


def write_shards(df: DataFrame, path: str, key_col: str = "doc_id", shards: int = SHARDS, files_per_shard: int = 64) -> None:
    """Write ``df`` as Parquet folders ``shard=N``, each dealt into ``files_per_shard`` files by row content."""
    sharded = assign_shards(df, key_col, shards).drop("grown_shard")
    part = F.pmod(F.monotonically_increasing_id(), F.lit(files_per_shard))
    sharded.withColumn("_part", part).repartition("shard", "_part").drop("_part").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, its place there, and its shard if one more were appended."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return number_rows(assign_shards(docs), ["shard"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
