"""Text features of the article collection: words, TF-IDF, unit vectors and wide tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import DEFAULT_NUM_FEATURES, ENGLISH_STOP_WORDS, without_stop_words, words
from tessera.operators import tfidf as tf_ops
from tessera.plans.corpus import ARTICLE_FILES_INGEST_SQL, labelled_articles
from tessera.session import cut_lineage
from tessera.sources import tables


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, words)``: each article's lower-cased ASCII-letter words, repeats kept."""
    arts = tables.articles(spark, data_dir).select("id", words(F.col("text")).alias("words"))
    return tf_ops.distinct_articles(arts)


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, filtered)``: words without English stop words, order and repeats kept."""
    arts = tables.articles(spark, data_dir).select("id", without_stop_words(words(F.col("text"))).alias("filtered"))
    return tf_ops.distinct_articles(arts)


def article_terms(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(id, bucket, tf)`` over all distinct articles, with one sentinel row each (bucket -1)."""
    return tf_ops.article_terms(tables.articles(spark, data_dir), num_features)


def labelled_terms(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(id, label, bucket, tf)`` over the distinct articles of labelled corpora."""
    return tf_ops.article_terms(labelled_articles(spark, data_dir), num_features, keep=("label",))


def hashed_tf(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(id, bucket, tf)``: filtered word occurrences per article and hash bucket."""
    return tf_ops.term_frequencies(article_terms(spark, data_dir, num_features))


def idf_weights(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(bucket, df, idf)`` for every bucket over all distinct articles."""
    return tf_ops.idf_table(article_terms(spark, data_dir, num_features), num_features)


def tfidf(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(id, bucket, weight)``: unnormalized TF-IDF of every article and used bucket."""
    return tf_ops.weighted_terms(article_terms(spark, data_dir, num_features), num_features)


def unit_vectors(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(id, vector)``: dense L2-normalized TF-IDF vector of every distinct article."""
    return tf_ops.unit_vectors(article_terms(spark, data_dir, num_features), num_features)


def labelled_weights(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(id, label, weights)`` with IDF fitted on the labelled corpus only."""
    return tf_ops.dense_tfidf(labelled_terms(spark, data_dir, num_features), num_features, keep=("label",))


def wide_features(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(id, w0..w19, label)``: one row per labelled article, zero vectors kept."""
    dense = labelled_weights(spark, data_dir, num_features)
    return dense.select("id", *tf_ops.wide_columns(F.col("weights"), num_features), "label")


def column_extent(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(column, min, max)`` of each wide weight column over the labelled corpus."""
    return extents(labelled_weights(spark, data_dir, num_features), num_features)


def extents(dense: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(column, min, max)`` of each dimension of ``weights``: one aggregate row, unpivoted."""
    wide = dense.select(*tf_ops.wide_columns(F.col("weights"), num_features))
    names = [f"w{i}" for i in range(num_features)]
    aggs = wide.agg(
        *[F.min(c).alias(f"min_{c}") for c in names], *[F.max(c).alias(f"max_{c}") for c in names]
    )
    cells = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"min_{c}").alias("min"), F.col(f"max_{c}").alias("max")) for c in names]
    )
    return aggs.select(F.inline(cells))


def rescale(value, lo, hi, r0: float, r1: float):
    """Map ``value`` linearly from ``[lo, hi]`` onto ``[r0, r1]``, unclamped; midpoint if ``lo == hi``."""
    span = hi - lo
    return F.when(span == F.lit(0.0), F.lit((r0 + r1) / 2.0)).otherwise(
        F.lit(r0) + (value - lo) / span * F.lit(r1 - r0)
    )


def rescaled_columns(
    spark: SparkSession, data_dir: str, r0: float = 0.0, r1: float = 1.0, num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """``(id, bucket, scaled)``: each weight mapped from its column's extent onto ``[r0, r1]``.

    The extents are one aggregate row (two numbers per column), brought to the
    driver once and applied as literals.
    """
    dense = cut_lineage(labelled_weights(spark, data_dir, num_features))
    ext = {r["column"]: (r["min"], r["max"]) for r in extents(dense, num_features).collect()}
    lo = F.array(*[F.lit(float(ext[f"w{i}"][0] if ext else 0.0)) for i in range(num_features)])
    hi = F.array(*[F.lit(float(ext[f"w{i}"][1] if ext else 0.0)) for i in range(num_features)])
    cells = dense.select("id", F.posexplode("weights").alias("bucket", "w"))
    return cells.select(
        "id",
        F.col("bucket").cast("int").alias("bucket"),
        rescale(F.col("w"), F.element_at(lo, F.col("bucket") + 1), F.element_at(hi, F.col("bucket") + 1), r0, r1).alias(
            "scaled"
        ),
    )


# Reference SQL (DuckDB, over views named like the tables) -------------------------------------

TOKENS_SQL = """
SELECT id, regexp_extract_all(lower(coalesce(any_value(text), '')), '[a-z]+') AS words
FROM articles GROUP BY id
"""

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

CONTENT_TOKENS_SQL = f"""
SELECT id, list_filter(words, lambda w: NOT list_contains({_STOP_LIST}, w)) AS filtered
FROM ({TOKENS_SQL})
"""


# Spark SQL's ``hash`` (Murmur3 x86-32, seed 42, each trailing byte mixed as a block of
# its own) spelled in DuckDB SQL for ASCII words, as the bucket of the reference SQL.
_M32 = 4294967296


def _mul32(a: str, b: int) -> str:
    return f"(CAST((CAST({a} AS HUGEINT) * {b}) % {_M32} AS BIGINT))"


def _rotl32(x: str, r: int) -> str:
    return f"list_transform([{x}], lambda x{r}: (((x{r} << {r}) | (x{r} >> {32 - r})) & {_M32 - 1}))[1]"


def _mix_k1(k: str) -> str:
    return _mul32(_rotl32(_mul32(k, 0xCC9E2D51), 15), 0x1B873593)


def _mix_h1(h: str, k: str) -> str:
    return f"((({_rotl32(f'xor({h}, {k})', 13)}) * 5 + {0xE6546B64}) % {_M32})"


def _fmix(h: str, n: str) -> str:
    s1 = f"list_transform([xor({h}, {n})], lambda f1: xor(f1, f1 >> 16))[1]"
    s2 = f"list_transform([{_mul32(s1, 0x85EBCA6B)}], lambda f2: xor(f2, f2 >> 13))[1]"
    return f"list_transform([{_mul32(s2, 0xC2B2AE35)}], lambda f3: xor(f3, f3 >> 16))[1]"


def bucket_sql(word: str, num_features: int) -> str:
    """DuckDB expression: non-negative remainder of Spark's ``hash(word)`` by ``num_features``."""
    block = " + ".join(f"ascii(substr({word}, 4 * i + {j + 1}, 1)) * {256 ** j}" for j in range(4))
    blocks = f"list_transform(range(0, length({word}) // 4), lambda i: CAST({block} AS BIGINT))"
    step = _mix_h1("h", _mix_k1("k"))
    h_blocks = f"list_reduce({blocks}, lambda h, k: {step}, CAST(42 AS BIGINT))"
    tail = f"list_transform(range(4 * (length({word}) // 4), length({word})), lambda t: CAST(ascii(substr({word}, t + 1, 1)) AS BIGINT))"
    h_tail = f"list_reduce({tail}, lambda h, k: {step}, {h_blocks})"
    final = _fmix(h_tail, f"CAST(length({word}) AS BIGINT)")
    signed = f"list_transform([{final}], lambda u: CASE WHEN u >= 2147483648 THEN u - {_M32} ELSE u END)[1]"
    return f"CAST((({signed}) % {num_features} + {num_features}) % {num_features} AS INTEGER)"


def _tfidf_sql(docs: str, num_features: int, keep: str = "") -> str:
    """CTEs ``docs, words, hashed, tf, n, idf, w`` over a ``docs(id, text{keep})`` source."""
    extra = f", {keep}" if keep else ""
    return f"""
docs AS ({docs}),
words AS (SELECT id, unnest(filtered) AS word FROM (
          SELECT id, list_filter(regexp_extract_all(lower(coalesce(text, '')), '[a-z]+'),
                                 lambda x: NOT list_contains({_STOP_LIST}, x)) AS filtered FROM docs)),
hashed AS (SELECT word, {bucket_sql('word', num_features)} AS bucket FROM (SELECT DISTINCT word FROM words)),
tf AS (SELECT id, bucket, CAST(count(*) AS DOUBLE) AS tf FROM words JOIN hashed USING (word) GROUP BY id, bucket),
n AS (SELECT count(*) AS n FROM docs),
idf AS (SELECT b.bucket, coalesce(d.df, 0) AS df,
               ln((CAST((SELECT n FROM n) AS DOUBLE) + 1) / (coalesce(d.df, 0) + 1)) AS idf
        FROM (SELECT CAST(range AS INTEGER) AS bucket FROM range({num_features})) b
        LEFT JOIN (SELECT bucket, count(*) AS df FROM tf GROUP BY bucket) d USING (bucket)),
w AS (SELECT tf.id, tf.bucket, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (bucket)),
dense AS (SELECT docs.id{extra}, list_transform(range({num_features}), lambda b:
                 coalesce(list_filter(e, lambda x: x.bucket = b)[1].weight, 0.0)) AS weights
          FROM docs LEFT JOIN (SELECT id, list(struct_pack(bucket := bucket, weight := weight)) AS e FROM w GROUP BY id) g
          USING (id))"""


ALL_DOCS_SQL = "SELECT id, any_value(text) AS text FROM articles GROUP BY id"
LABELLED_DOCS_SQL = """SELECT a.id, any_value(a.text) AS text, any_value(d.label) AS label
FROM articles a JOIN corpus_dirs d ON d.corpus = a.corpus WHERE d.label IS NOT NULL GROUP BY a.id"""

HASHED_TF_SQL = f"WITH {_tfidf_sql(ALL_DOCS_SQL, 20)} SELECT id, bucket, tf FROM tf"
IDF_WEIGHTS_SQL = f"WITH {_tfidf_sql(ALL_DOCS_SQL, 20)} SELECT bucket, df, idf FROM idf"
TFIDF_SQL = f"WITH {_tfidf_sql(ALL_DOCS_SQL, 20)} SELECT id, bucket, weight FROM w"


def _unit(weights: str) -> str:
    norm = f"sqrt(list_sum(list_transform({weights}, lambda x: x * x)))"
    return f"CASE WHEN {norm} > 0 THEN list_transform({weights}, lambda x: x / {norm}) ELSE {weights} END"


UNIT_VECTORS_SQL = f"WITH {_tfidf_sql(ALL_DOCS_SQL, 20)} SELECT id, {_unit('weights')} AS vector FROM dense"

_WIDE = ", ".join(f"weights[{i + 1}] AS w{i}" for i in range(20))
WIDE_FEATURES_SQL = f"WITH {_tfidf_sql(LABELLED_DOCS_SQL, 20, 'label')} SELECT id, {_WIDE}, label FROM dense"

COLUMN_EXTENT_SQL = f"""
WITH {_tfidf_sql(LABELLED_DOCS_SQL, 20, 'label')},
cells AS (SELECT id, CAST(generate_subscripts(weights, 1) - 1 AS INTEGER) AS bucket, unnest(weights) AS w FROM dense)
SELECT 'w' || bucket AS "column", min(w) AS min, max(w) AS max FROM cells GROUP BY bucket
"""

RESCALED_COLUMNS_SQL = f"""
WITH {_tfidf_sql(LABELLED_DOCS_SQL, 20, 'label')},
cells AS (SELECT id, CAST(generate_subscripts(weights, 1) - 1 AS INTEGER) AS bucket, unnest(weights) AS w FROM dense),
ext AS (SELECT bucket, min(w) AS lo, max(w) AS hi FROM cells GROUP BY bucket)
SELECT id, bucket, CASE WHEN hi = lo THEN 0.5 ELSE (w - lo) / (hi - lo) END AS scaled
FROM cells JOIN ext USING (bucket)
"""

LIVE_WORD_WEIGHTS_SQL = f"""
WITH docs AS (SELECT id, text FROM ({ARTICLE_FILES_INGEST_SQL})),
     found AS (SELECT DISTINCT id, unnest(regexp_extract_all(lower(coalesce(text, '')), '[a-z]+')) AS word FROM docs)
SELECT word, count(*) AS df, ln(((SELECT count(*) FROM docs) + 1) / (count(*) + 1)) AS idf
FROM found WHERE NOT list_contains({_STOP_LIST}, word) GROUP BY word
"""
