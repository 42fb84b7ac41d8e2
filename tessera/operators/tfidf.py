"""Hashed TF-IDF features of an article collection.

Plan shape, chosen for large corpora:

* Words are exploded, filtered and hashed inside whole-stage code generation, and
  counted per ``(id, bucket)`` with partial aggregation before the shuffle, so no
  text and no per-word value ever crosses the network: the shuffle carries at most
  one row per article and used bucket. Copies of an article (rows sharing an id)
  are identical; a sentinel row counts them and the counts are divided by it.
* Document frequencies and the document count N are one aggregate of at most
  ``num_features + 1`` rows; the IDF table is therefore proven small and joins
  back by broadcast, and no driver-side loop or second pass is involved.
* The IDF aggregate reads the same columns of the term table as the per-article
  side (it counts ``tf``), so both plans agree up to the term table's last exchange
  and Spark reuses it: the text is scanned and tokenized a single time.
* Dense vectors are rebuilt per article with one more grouping; articles without
  words stay as zero vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import DEFAULT_NUM_FEATURES, ENGLISH_STOP_WORDS, hash_bucket, words


def distinct_articles(articles: DataFrame, key: str = "id") -> DataFrame:
    """One row per article id; rows sharing an id are copies, so any one is kept."""
    return articles.dropDuplicates([key])


#: Bucket of the sentinel row each article contributes once; it carries the copy count.
DOCUMENT_BUCKET = -1


def article_terms(articles: DataFrame, num_features: int = DEFAULT_NUM_FEATURES, keep=()) -> DataFrame:
    """``(id, *keep, bucket, tf)``: term frequency per article and used bucket, plus one
    sentinel row per article with ``bucket = -1`` and ``tf = 1``.

    Words are exploded, stop words dropped and buckets hashed inside whole-stage
    code generation, and the counts are partially aggregated per ``(id, bucket)``
    before any shuffle, so the shuffle carries at most one row per article and used
    bucket instead of one value per word. Rows sharing an id are identical copies:
    each source row adds one to the sentinel, and a window by id divides the counts
    by that number, which leaves the output partitioned by id.
    """
    stop = sorted({w.lower() for w in ENGLISH_STOP_WORDS})
    exploded = articles.select("id", *keep, F.posexplode_outer(words(F.col("text"))).alias("pos", "word"))
    content = F.when(F.col("word").isNotNull() & ~F.col("word").isin(*stop), hash_bucket(F.col("word"), num_features))
    marker = F.when(F.col("pos").isNull() | (F.col("pos") == F.lit(0)), F.lit(DOCUMENT_BUCKET))
    tagged = exploded.select("id", *keep, F.explode(F.array(content, marker)).alias("bucket")).where(
        F.col("bucket").isNotNull()
    )
    counts = tagged.groupBy("id", *keep, "bucket").agg(F.count(F.lit(1)).alias("n"))
    per_article = Window.partitionBy("id", *keep)
    copies = F.max(F.when(F.col("bucket") == F.lit(DOCUMENT_BUCKET), F.col("n"))).over(per_article)
    return counts.select("id", *keep, F.col("bucket").cast("int").alias("bucket"), (F.col("n") / copies).alias("tf"))


def term_frequencies(terms: DataFrame) -> DataFrame:
    """``(id, bucket, tf)``: word occurrences per article and bucket; colliding words add up."""
    return terms.where(F.col("bucket") >= F.lit(0)).select("id", "bucket", "tf")


def idf_table(terms: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(bucket, df, idf)`` for every bucket, with ``idf = ln((N + 1) / (df + 1))``.

    N counts every distinct article, including those without words: it is the
    number of sentinel rows. ``df`` is the number of articles with a row in the
    bucket, counted over ``tf`` so that this branch shares the term table's shuffle
    with the per-article side instead of tokenizing the text again. Both come from one aggregate of at most ``num_features + 1`` rows, so
    finishing it on one task is bounded work.
    """
    spark = terms.sparkSession
    counts = terms.groupBy("bucket").agg(F.count("tf").alias("df"))
    slots = spark.range(DOCUMENT_BUCKET, num_features).select(F.col("id").cast("int").alias("bucket"))
    full = slots.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", F.coalesce(F.col("df"), F.lit(0)).cast("long").alias("df")
    )
    whole = Window.partitionBy(F.lit(0))
    n_docs = F.max(F.when(F.col("bucket") == F.lit(DOCUMENT_BUCKET), F.col("df"))).over(whole)
    return (
        full.select("bucket", "df", n_docs.alias("n"))
        .where(F.col("bucket") >= F.lit(0))
        .select(
            "bucket",
            "df",
            F.log((F.col("n").cast("double") + F.lit(1.0)) / (F.col("df").cast("double") + F.lit(1.0))).alias("idf"),
        )
    )


def weighted_terms(terms: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(id, bucket, weight)`` for every article and used bucket, from one text pass."""
    return tfidf_rows(term_frequencies(terms), idf_table(terms, num_features))


def tfidf_rows(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``(id, bucket, weight)`` with ``weight = tf * idf``; the IDF table is bucket-sized."""
    return tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket", "left").select(
        "id",
        "bucket",
        (F.col("tf") * F.coalesce(F.col("idf"), F.lit(0.0))).alias("weight"),
    )


def _dense(entries: Column, num_features: int) -> Column:
    lookup = F.map_from_entries(entries)
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_features - 1)),
        lambda i: F.coalesce(F.element_at(lookup, i), F.lit(0.0)),
    )


def dense_tfidf(terms: DataFrame, num_features: int = DEFAULT_NUM_FEATURES, keep=()) -> DataFrame:
    """``(id, *keep, weights)``: every distinct article with its unnormalized TF-IDF vector.

    Articles without words have only their sentinel row and get an all-zero vector.
    The IDF branch shares the term table's last exchange, so the text is read once.
    """
    return dense_weights(terms, idf_table(terms, num_features), num_features, keep)


def dense_weights(terms: DataFrame, idf: DataFrame, num_features: int = DEFAULT_NUM_FEATURES, keep=()) -> DataFrame:
    """``(id, *keep, weights)`` of ``terms`` under a given IDF table, which may come from other articles."""
    weighted = terms.join(F.broadcast(idf.select("bucket", "idf")), "bucket", "left")
    entry = F.when(F.col("bucket") >= F.lit(0), F.struct("bucket", (F.col("tf") * F.col("idf")).alias("weight")))
    return weighted.groupBy("id", *keep).agg(_dense(F.collect_list(entry), num_features).alias("weights"))


def l2_normalize(vector: Column) -> Column:
    """Scale to unit Euclidean length; an all-zero vector stays all zero."""
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm > F.lit(0.0), F.transform(vector, lambda x: x / norm)).otherwise(vector)


def unit_vectors(bucketed: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(id, vector)``: L2-normalized dense TF-IDF vector of every distinct article."""
    dense = dense_tfidf(bucketed, num_features)
    return dense.select("id", l2_normalize(F.col("weights")).alias("vector"))


def wide_columns(weights: Column, num_features: int = DEFAULT_NUM_FEATURES, prefix: str = "w") -> list[Column]:
    """One column per dimension of a dense vector: ``w0 .. w{n-1}``."""
    return [weights.getItem(i).alias(f"{prefix}{i}") for i in range(num_features)]
