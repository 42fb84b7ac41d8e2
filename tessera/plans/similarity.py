"""The article similarity graph: pair scores, thresholded edges and graph analytics on them.

Every distinct article is a vertex, isolated or not. Edges join articles whose
unit TF-IDF vectors have a dot product strictly above a threshold, oriented from
the smaller to the larger id compared as strings.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import DEFAULT_NUM_FEATURES, words
from tessera.operators import lsh
from tessera.operators import similarity as sim
from tessera.operators import similarity_graph as sg
from tessera.operators import tfidf as tf_ops
from tessera.operators.set_join import similar_sets
from tessera.plans.features import ALL_DOCS_SQL, _tfidf_sql, _unit, article_terms
from tessera.session import cut_lineage, work_path
from tessera.sources import tables
from tessera.sources.jsonlines import write_csv, write_sorted_csv

DEFAULT_THRESHOLD = 0.8
EXPORT_THRESHOLD = 0.95
WIDE_NUM_FEATURES = 1024
#: Words in a run when texts are compared by the runs they share.
SHINGLE_WORDS = 3


def article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id)``: every distinct article id."""
    return tables.articles(spark, data_dir).select("id").distinct()


def worded_vectors(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(id, vector)`` of every article with words; one without is similar to none."""
    vectors = tf_ops.unit_vectors(article_terms(spark, data_dir, num_features), num_features)
    return vectors.where(F.exists("vector", lambda x: x != F.lit(0.0)))


def pair_similarity(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(src, dst, relationship)`` for every unordered pair of distinct articles."""
    vectors = tf_ops.unit_vectors(article_terms(spark, data_dir, num_features), num_features)
    return sim.all_pairs(vectors, None, num_features)


def related_articles(spark: SparkSession, data_dir: str, k: int = 5, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(id, position, related, relationship)``: a 'see also' list of ``k`` articles for every article."""
    return sim.nearest_by_cosine(worded_vectors(spark, data_dir, num_features), k, num_features)


def similarity_edges(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """``(src, dst, relationship)`` for pairs with cosine similarity strictly above ``threshold``."""
    if num_features <= 64:
        return sim.all_pairs(worded_vectors(spark, data_dir, num_features), threshold, num_features)
    terms = article_terms(spark, data_dir, num_features)
    rows = tf_ops.weighted_terms(terms, num_features)
    return sim.all_pairs(sim.sparse_unit_vectors(rows), threshold, num_features, sparse=True)


def wide_hash_similarity_edges(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Similarity edges over 1,024 hash buckets, for sparser graphs at scale."""
    return similarity_edges(spark, data_dir, threshold, WIDE_NUM_FEATURES)


def approx_similarity_edges(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD, num_features: int = WIDE_NUM_FEATURES
) -> DataFrame:
    """Similarity edges over 1,024 buckets found by LSH banding: may miss pairs, never invents one.

    Candidates share a band of random-hyperplane sign bits and are scored exactly, so
    every returned row carries its exact similarity.
    """
    terms = article_terms(spark, data_dir, num_features)
    rows = tf_ops.weighted_terms(terms, num_features)
    return lsh.approx_pairs(sim.sparse_unit_vectors(rows), threshold, num_features)


def text_shingles(articles: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, items)``: each distinct text's set of runs of ``length`` words, as 64-bit hashes.

    A text's id is the smallest id among its articles. A shorter text is one run of all its words.
    """
    def runs(listed: Column) -> Column:
        hashes = F.transform(listed, lambda w, i: F.xxhash64(w, *[F.get(listed, i + k) for k in range(1, length)]))
        return F.array_distinct(F.slice(hashes, F.lit(1), F.greatest(F.size(listed) - (length - 1), F.lit(1))))

    # As the variable of a lambda, the words are found once for each text and not once for each run.
    items = F.transform(F.array(words(F.col("text"))), runs)[0]
    hashed = articles.where("text IS NOT NULL").select("id", F.sha2("text", 256).alias("text"), items.alias("items"))
    return hashed.groupBy("text").agg(F.min("id").alias("id"), F.first("items").alias("items")).select("id", "items")


def shingle_join_pairs(
    spark: SparkSession, data_dir: str, length: int = SHINGLE_WORDS, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """``(src, dst, similarity)``: different texts that share more than ``threshold`` of their word runs."""
    return similar_sets(text_shingles(tables.articles(spark, data_dir), length), threshold)


def similarity_graph(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD):
    """``(vertices, edges)`` of the similarity graph; edges are checkpointed once and reused."""
    vertices = article_ids(spark, data_dir)
    edges = cut_lineage(similarity_edges(spark, data_dir, threshold))
    return vertices, edges


def vector_graph(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> sg.VectorGraph:
    """The similarity graph of all articles with words, without its edges as rows."""
    return sg.vector_graph(worded_vectors(spark, data_dir), threshold, DEFAULT_NUM_FEATURES)


def _of_articles(spark: SparkSession, data_dir: str, graph: sg.VectorGraph, measure: DataFrame) -> DataFrame:
    """``measure`` with the id of each vertex; articles without words have nulls in it."""
    named = graph.vertices.select("id", "idx").join(measure, "idx").drop("idx")
    return article_ids(spark, data_dir).join(named, "id", "left")


def _degrees(spark: SparkSession, data_dir: str, graph: sg.VectorGraph) -> DataFrame:
    found = _of_articles(spark, data_dir, graph, sg.degrees(graph))
    return found.select("id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("out_degree", "in_degree")])


def _ranks(spark: SparkSession, data_dir: str, graph: sg.VectorGraph, both_ways: bool = False) -> DataFrame:
    reset = 0.15
    ranks = _of_articles(spark, data_dir, graph, sg.pagerank(graph, both_ways, reset=reset))
    ranks = cut_lineage(ranks.select("id", F.coalesce("rank", F.lit(reset)).alias("rank")))
    # Ranks are scaled to sum to the number of articles.
    mean = ranks.agg(F.avg("rank").alias("mean"))
    return ranks.crossJoin(F.broadcast(mean)).select("id", (F.col("rank") / F.col("mean")).alias("pagerank"))


def _triangles(spark: SparkSession, data_dir: str, graph: sg.VectorGraph) -> DataFrame:
    found = _of_articles(spark, data_dir, graph, sg.triangle_counts(graph))
    return found.select("id", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def _components(spark: SparkSession, data_dir: str, graph: sg.VectorGraph) -> DataFrame:
    roots = graph.vertices.select(F.col("idx").alias("component"), F.col("id").alias("root"))
    found = _of_articles(spark, data_dir, graph, sg.components(graph).join(roots, "component").select("idx", "root"))
    return found.select("id", F.coalesce("root", "id").alias("component"))


def _weighted_edges(graph: sg.VectorGraph) -> DataFrame:
    """``(src, dst, relationship, weight)``; each pair takes its weight from ``src`` as it is found."""
    weight = F.when(F.col("out_degree") > 0, F.lit(1.0) / F.col("out_degree")).otherwise(0.0)
    vectors = graph.vertices.join(sg.degrees(graph), "idx").select("id", "vector", weight.alias("weight"))
    return sim.all_pairs(vectors, graph.threshold, graph.dims, carried="weight")


def graph_vertices(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``(id, out_degree, in_degree)`` of every article in the similarity graph."""
    return _degrees(spark, data_dir, vector_graph(spark, data_dir, threshold))


def pagerank(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``(id, pagerank)``: 10 rounds, reset 0.15, on the directed similarity graph."""
    return _ranks(spark, data_dir, vector_graph(spark, data_dir, threshold))


def undirected_pagerank(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``(id, pagerank)`` with every similarity edge followed both ways."""
    return _ranks(spark, data_dir, vector_graph(spark, data_dir, threshold), both_ways=True)


def transition_weights(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``(src, dst, weight)``: one over the out-degree of each edge's source."""
    return _weighted_edges(vector_graph(spark, data_dir, threshold)).select("src", "dst", "weight")


def triangle_counts(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``(id, count)``: triangles through each article, direction ignored."""
    return _triangles(spark, data_dir, vector_graph(spark, data_dir, threshold))


def components(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``(id, component)``: smallest id (as a string) of each article's connected component."""
    return _components(spark, data_dir, vector_graph(spark, data_dir, threshold))


def vertex_report(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``(id, pagerank, component)`` for every article."""
    graph = vector_graph(spark, data_dir, threshold)
    ranks, comps = _ranks(spark, data_dir, graph), _components(spark, data_dir, graph)
    return ranks.join(comps, "id").select("id", "pagerank", "component")


def edge_export(spark: SparkSession, data_dir: str, threshold: float = EXPORT_THRESHOLD) -> DataFrame:
    """``(source, target)``: edges above 0.95 with numeric ids, oriented by string order."""
    edges = similarity_edges(spark, data_dir, threshold)
    return edges.select(F.col("src").cast("long").alias("source"), F.col("dst").cast("long").alias("target"))


def graph_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: float = EXPORT_THRESHOLD
) -> DataFrame:
    """Write the 0.95 graph as headed edge and node CSV files; return the node rows.

    Edge files hold ``source,target`` sorted by source then target; node files hold
    ``ID,PageRank,Component``. Both are written by the executors.
    """
    out_dir = out_dir or work_path(spark, "graph-export")
    graph = vector_graph(spark, data_dir, threshold)
    ranks, comps = _ranks(spark, data_dir, graph), _components(spark, data_dir, graph)
    nodes = cut_lineage(
        ranks.join(comps, "id").select(
            F.col("id").cast("long").alias("ID"),
            F.col("pagerank").alias("PageRank"),
            F.col("component").cast("long").alias("Component"),
        )
    )
    edges = sim.all_pairs(graph.vertices, threshold, graph.dims)
    numeric = edges.select(F.col("src").cast("long").alias("source"), F.col("dst").cast("long").alias("target"))
    write_sorted_csv(numeric, os.path.join(out_dir, "edges"), ["source", "target"])
    write_csv(nodes, os.path.join(out_dir, "nodes"))
    return nodes


def similarity_graph_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """PageRank, triangle count and component of every article; writes edge and vertex tables.

    The edge table carries ``src, dst, relationship, weight`` (the PageRank
    transition weight); the vertex table the returned rows.
    """
    out_dir = out_dir or work_path(spark, "similarity-graph")
    graph = vector_graph(spark, data_dir, threshold)
    _weighted_edges(graph).write.parquet(os.path.join(out_dir, "edges"))
    ranks = _ranks(spark, data_dir, graph)
    tri = _triangles(spark, data_dir, graph)
    comps = _components(spark, data_dir, graph)
    report = ranks.join(tri, "id").join(comps, "id").select(
        "id", "pagerank", F.col("count").alias("triangles"), "component"
    )
    path = os.path.join(out_dir, "vertices")
    report.write.parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB, over views named like the tables) -------------------------------------

SHINGLE_JOIN_PAIRS_SQL = """
WITH texts AS (SELECT text, min(id) AS id FROM articles WHERE text IS NOT NULL GROUP BY text),
     listed AS (SELECT id, regexp_extract_all(lower(text), '[a-z]+') AS w FROM texts),
     sets AS (SELECT id, CASE WHEN len(w) < 3 THEN [array_to_string(w, ' ')]
                              ELSE list_distinct(list_transform(list_zip(w, w[2:], w[3:], true), lambda z: z[1] || ' ' || z[2] || ' ' || z[3])) END AS s
              FROM listed WHERE len(w) > 0),
     pairs AS (SELECT a.id AS src, b.id AS dst, len(list_intersect(a.s, b.s)) AS o, len(a.s) + len(b.s) AS n
               FROM sets a JOIN sets b ON a.id < b.id)
SELECT src, dst, o / (n - o) AS similarity FROM pairs WHERE 5 * o > 4 * (n - o)
"""


def _edges_sql(threshold: float | None, num_features: int = DEFAULT_NUM_FEATURES) -> str:
    """CTEs ending in ``v(id)`` and ``edges(src, dst, relationship)``."""
    cond = "" if threshold is None else f"WHERE relationship > {threshold}"
    return f"""{_tfidf_sql(ALL_DOCS_SQL, num_features)},
unit AS (SELECT id, {_unit('weights')} AS vector FROM dense),
v AS (SELECT id FROM docs),
pairs AS (SELECT a.id AS src, b.id AS dst, list_dot_product(a.vector, b.vector) AS relationship
          FROM unit a JOIN unit b ON a.id < b.id),
edges AS (SELECT * FROM pairs {cond})"""


def _rank_sql(edges: str) -> str:
    rounds = []
    for i in range(1, 11):
        rounds.append(
            f"r{i} AS (SELECT v.id, 0.15 + 0.85 * coalesce(s.s, 0.0) AS rank FROM v LEFT JOIN "
            f"(SELECT e.dst, sum(r.rank * e.w) AS s FROM e JOIN r{i - 1} r ON r.id = e.src GROUP BY e.dst) s "
            f"ON s.dst = v.id)"
        )
    return f"""e AS (SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS w FROM ({edges})),
r0 AS (SELECT id, CAST(1.0 AS DOUBLE) AS rank FROM v),
{", ".join(rounds)},
ranks AS (SELECT id, rank * (SELECT count(*) FROM r10) / (SELECT sum(rank) FROM r10) AS pagerank FROM r10)"""


_COMPONENTS = """und AS (SELECT src AS a, dst AS b FROM edges UNION ALL SELECT dst, src FROM edges),
reach(id, r) AS (SELECT id, id FROM v UNION SELECT und.b, reach.r FROM reach JOIN und ON und.a = reach.id),
comps AS (SELECT id, min(r) AS component FROM reach GROUP BY id)"""

_TRIANGLES = """tri AS (SELECT e1.src AS a, e1.dst AS b, e2.dst AS c
        FROM edges e1 JOIN edges e2 ON e2.src = e1.dst JOIN edges e3 ON e3.src = e1.src AND e3.dst = e2.dst),
corners AS (SELECT a AS id FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri),
tris AS (SELECT v.id, count(corners.id) AS count FROM v LEFT JOIN corners ON corners.id = v.id GROUP BY v.id)"""

PAIR_SIMILARITY_SQL = f"WITH {_edges_sql(None)} SELECT src, dst, relationship FROM edges"
RELATED_ARTICLES_SQL = f"""WITH {_edges_sql(None)},
both_ways AS (SELECT src AS id, dst AS related, relationship FROM edges UNION ALL SELECT dst, src, relationship FROM edges),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(relationship, 6) DESC, related) AS position
           FROM both_ways WHERE round(relationship, 6) > 0)
SELECT id, CAST(position AS INTEGER) AS position, related, relationship FROM ranked WHERE position <= 5"""
SIMILARITY_EDGES_SQL = f"WITH {_edges_sql(DEFAULT_THRESHOLD)} SELECT src, dst, relationship FROM edges"
WIDE_HASH_SIMILARITY_EDGES_SQL = (
    f"WITH {_edges_sql(DEFAULT_THRESHOLD, WIDE_NUM_FEATURES)} SELECT src, dst, relationship FROM edges"
)
EDGE_EXPORT_SQL = (
    f"WITH {_edges_sql(EXPORT_THRESHOLD)} SELECT CAST(src AS BIGINT) AS source, CAST(dst AS BIGINT) AS target FROM edges"
)
GRAPH_VERTICES_SQL = f"""WITH {_edges_sql(DEFAULT_THRESHOLD)}
SELECT v.id, (SELECT count(*) FROM edges WHERE src = v.id) AS out_degree,
       (SELECT count(*) FROM edges WHERE dst = v.id) AS in_degree FROM v"""
TRANSITION_WEIGHTS_SQL = f"""WITH {_edges_sql(DEFAULT_THRESHOLD)}
SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS weight FROM edges"""
PAGERANK_SQL = f"WITH {_edges_sql(DEFAULT_THRESHOLD)}, {_rank_sql('SELECT src, dst FROM edges')} SELECT id, pagerank FROM ranks"
UNDIRECTED_PAGERANK_SQL = (
    f"WITH {_edges_sql(DEFAULT_THRESHOLD)}, "
    f"{_rank_sql('SELECT src, dst FROM edges UNION SELECT dst, src FROM edges')} SELECT id, pagerank FROM ranks"
)
TRIANGLE_COUNTS_SQL = f"WITH {_edges_sql(DEFAULT_THRESHOLD)}, {_TRIANGLES} SELECT id, count FROM tris"
COMPONENTS_SQL = f"WITH RECURSIVE {_edges_sql(DEFAULT_THRESHOLD)}, {_COMPONENTS} SELECT id, component FROM comps"
VERTEX_REPORT_SQL = f"""WITH RECURSIVE {_edges_sql(DEFAULT_THRESHOLD)}, {_rank_sql('SELECT src, dst FROM edges')}, {_COMPONENTS}
SELECT ranks.id, ranks.pagerank, comps.component FROM ranks JOIN comps USING (id)"""
GRAPH_EXPORT_SQL = f"""WITH RECURSIVE {_edges_sql(EXPORT_THRESHOLD)}, {_rank_sql('SELECT src, dst FROM edges')}, {_COMPONENTS}
SELECT CAST(ranks.id AS BIGINT) AS ID, ranks.pagerank AS PageRank, CAST(comps.component AS BIGINT) AS Component
FROM ranks JOIN comps USING (id)"""
SIMILARITY_GRAPH_ANALYSIS_SQL = f"""WITH RECURSIVE {_edges_sql(DEFAULT_THRESHOLD)}, {_rank_sql('SELECT src, dst FROM edges')},
{_COMPONENTS}, {_TRIANGLES}
SELECT ranks.id, ranks.pagerank, tris.count AS triangles, comps.component
FROM ranks JOIN tris USING (id) JOIN comps USING (id)"""
