"""Mix sources to target weights: temperature sampling realised as permuted passes.

A source's share of all words is raised to an exponent between 0 (all sources equal) and
1 (as they come), and the weights are normalised. The exponent is found by bisection.
Each source is then read in passes, every pass in a new order, until its budget is used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage, work_path
from tessera.sources.tables import read_table

#: Entropy of the weights to reach, as a part of the entropy of equal weights.
EVENNESS = 0.95
#: Most passes over a source that the weights may ask for.
MAX_PASSES = 4.0
#: Words of a source that are permuted together.
BLOCK_WORDS = 2_000_000
#: Bisection halves the range of exponents so many times.
HALVINGS = 20
SEED = 17


def _weigh(sources: DataFrame, exponent: float) -> tuple[float, float]:
    """Entropy of the weights at an exponent, relative to equal weights, and the most passes they ask for."""
    raised = F.pow("share", F.lit(exponent))
    total, logs, passes, n = (
        sources.select(raised.alias("w"), "share")
        .agg(F.sum("w"), F.sum(F.col("w") * F.log("w")), F.max(F.col("w") / F.col("share")), F.count(F.lit(1)))
        .first()
    )
    if n < 2:
        return 1.0, 1.0
    return (math.log(total) - logs / total) / math.log(n), passes / total


def find_exponent(sources: DataFrame, evenness: float, max_passes: float, budget_share: float = 1.0) -> float:
    """The largest exponent whose weights are even enough, raised if it repeats a source too often.

    ``sources`` has each source's ``share`` of all words. A lower exponent makes weights
    more even and repeats small sources more, so both limits are met by bisection; the
    repetition limit wins if they exclude each other.
    """

    def bisect(holds_above) -> float:
        low, high = 0.0, 1.0
        for _ in range(HALVINGS):
            middle = (low + high) / 2
            low, high = (low, middle) if holds_above(middle) else (middle, high)
        return (low + high) / 2

    exponent = 1.0
    if _weigh(sources, 1.0)[0] < evenness:
        exponent = bisect(lambda x: _weigh(sources, x)[0] < evenness)
    if _weigh(sources, exponent)[1] * budget_share > max_passes:
        exponent = bisect(lambda x: _weigh(sources, x)[1] * budget_share <= max_passes)
    return exponent


def _order(*parts: Column) -> Column:
    return F.xxhash64(*parts, F.lit(SEED))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    budget_words: int | None = None,
    evenness: float = EVENNESS,
    max_passes: float = MAX_PASSES,
    block_words: int = BLOCK_WORDS,
    row_col: str | None = None,
) -> DataFrame:
    """``(id_col, source, weight, pass, block, words, place)``: one row each time a document is drawn.

    ``place`` runs from 0 to 1 within every source. Sorted by it, the rows of all sources
    interleave and each stretch of the result has the target weights. ``budget_words``
    defaults to the words of all documents. A source gets its weight's part of the budget,
    exceeded by less than one document. Words are cut at ASCII white space.

    A null source is a source of its own. Documents without a word weigh nothing and come
    with each pass that reaches them; sources without any word are left out. Rows are drawn in
    an order that follows from ``row_col``, a number of each row, or else from their places.
    """
    rows = docs.select(
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("words"),
    )
    rows = cut_lineage(rows)
    totals = rows.groupBy("source").agg(F.sum("words").alias("source_words")).where("source_words > 0")
    totals = cut_lineage(totals)
    all_words = totals.agg(F.sum("source_words")).first()[0] or 0
    sources = totals.withColumn("share", F.col("source_words") / F.lit(float(max(all_words, 1))))
    budget = all_words if budget_words is None else budget_words
    exponent = find_exponent(sources, evenness, max_passes, budget / max(all_words, 1)) if all_words else 1.0
    scale = sources.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    plan = cut_lineage(
        sources.select(
            F.col("source").alias("of"),
            "source_words",
            (F.pow("share", F.lit(exponent)) / F.lit(scale)).alias("weight"),
            F.ceil(F.col("source_words") / block_words).alias("blocks"),
        ).withColumn("due", F.col("weight") * F.lit(float(budget)))
    )
    drawn = (
        rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("block", F.pmod(_order(F.col("row")), F.col("blocks")))
        .withColumn("pass", F.explode(F.expr("sequence(0L, greatest(0L, ceil(due / source_words) - 1))")))
    )
    key = ["source", "pass", "block"]
    earlier = Window.partitionBy("source", "pass").orderBy(_order(F.col("pass"), F.col("block")), "block")
    blocks = (
        drawn.groupBy(*key)
        .agg(F.sum("words").alias("block_words"))
        .select(
            *[F.col(k).alias(f"of_{k}") for k in key],
            (F.sum("block_words").over(earlier.rowsBetween(Window.unboundedPreceding, 0)) - F.col("block_words")).alias("before"),
        )
    )
    inside = Window.partitionBy(*key).orderBy(_order(F.col("pass"), F.col("row")), "row")
    start = F.col("pass") * F.col("source_words") + F.col("before") + F.col("inside")
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("pass") == F.col("of_pass")) & (F.col("block") == F.col("of_block"))
    return (
        drawn.withColumn("inside", F.sum("words").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
        .join(blocks, same)
        .withColumn("place", start / F.col("due"))
        .where("place < 1")
        .select(F.col("id").alias(id_col), "source", "weight", "pass", "block", "words", "place")
    )


def mixed_documents(docs: DataFrame, text_col: str = "text", source_col: str = "source", **limits) -> DataFrame:
    """``docs`` with each row repeated as often as :func:`mix_sources` draws it.

    Rows are drawn one by one, whatever their ids: null ids stay, and rows with equal ids are
    drawn each on its own. The rows are stored with a number first, by which they are found again.
    """
    path = work_path(docs.sparkSession, "numbered-documents")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    narrow = rows.select("row", F.col(f"doc.`{text_col}`").alias("text"), F.col(f"doc.`{source_col}`").alias("source"))
    times = mix_sources(narrow, "row", "text", "source", row_col="row", **limits).groupBy("row").agg(F.count(F.lit(1)).alias("times"))
    return rows.join(times, "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("copy")).select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every draw of a document in a mix of the table's sources."""
    return mix_sources(read_table(spark, data_dir, "documents"))
