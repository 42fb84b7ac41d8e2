"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import duckdb
import pytest

from tessera.plans import conversations, corpus, features, messages, similarity
from tessera.plans.reference_sql import REFERENCE_SQL

TABLES = ["articles", "tweets", "relay_lines", "link_edges", "watchlists", "corpus_dirs", "article_lines"]

QUERIES = {
    "labelled_corpus": corpus.labelled_corpus,
    "capped_corpus": corpus.capped_corpus,
    "article_json_round_trip": corpus.article_json_round_trip,
    "article_files_ingest": corpus.article_files_ingest,
    "article_files_quarantine": corpus.article_files_quarantine,
    "tokens": features.tokens,
    "content_tokens": features.content_tokens,
    "hashed_tf": features.hashed_tf,
    "idf_weights": features.idf_weights,
    "tfidf": features.tfidf,
    "unit_vectors": features.unit_vectors,
    "wide_features": features.wide_features,
    "column_extent": features.column_extent,
    "rescaled_columns": features.rescaled_columns,
    "pair_similarity": similarity.pair_similarity,
    "similarity_edges": similarity.similarity_edges,
    "wide_hash_similarity_edges": similarity.wide_hash_similarity_edges,
    "related_articles": similarity.related_articles,
    "shingle_join_pairs": similarity.shingle_join_pairs,
    "edge_export": similarity.edge_export,
    "graph_vertices": similarity.graph_vertices,
    "transition_weights": similarity.transition_weights,
    "pagerank": similarity.pagerank,
    "undirected_pagerank": similarity.undirected_pagerank,
    "triangle_counts": similarity.triangle_counts,
    "components": similarity.components,
    "vertex_report": similarity.vertex_report,
    "graph_export": similarity.graph_export,
    "similarity_graph_analysis": similarity.similarity_graph_analysis,
    "message_text": messages.message_text,
    "relay_quarantine": messages.relay_quarantine,
    "message_tokens": messages.message_tokens,
    "hashtag_tokens": messages.hashtag_tokens,
    "hashtag_counts": messages.hashtag_counts,
    "top_hashtags": messages.top_hashtags,
    "watchlist_counts": messages.watchlist_counts,
    "watchlist_top": messages.watchlist_top,
    "article_mentions": conversations.article_mentions,
    "retweet_cascades": conversations.retweet_cascades,
    "tracked_messages": messages.tracked_messages,
    "tracked_hashtag_top": messages.tracked_hashtag_top,
    "first_match": messages.first_match,
    "term_counts": messages.term_counts,
    "zero_filled_term_counts": messages.zero_filled_term_counts,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_equals_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    want = _rows(con.sql(REFERENCE_SQL[name]).fetchall())
    got = _rows(QUERIES[name](spark, data_dir).collect())
    assert got == want
