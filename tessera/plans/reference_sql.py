"""DuckDB reference SQL for the queries whose result SQL can state exactly.

Each statement reads views named like the tables (``articles``, ``tweets``,
``relay_lines``, ``link_edges``, ``watchlists``, ``corpus_dirs``). The statements
live beside the code of the queries they describe; this module only names them.
Streaming queries share the SQL of their batch equivalents, since a drained
stream must equal the batch result.
"""

from tessera.plans import conversations, corpus, features, messages, similarity

REFERENCE_SQL = {
    "labelled_corpus": corpus.LABELLED_CORPUS_SQL,
    "capped_corpus": corpus.CAPPED_CORPUS_SQL,
    "article_json_round_trip": corpus.ARTICLE_JSON_ROUND_TRIP_SQL,
    "article_files_ingest": corpus.ARTICLE_FILES_INGEST_SQL,
    "article_files_quarantine": corpus.ARTICLE_FILES_QUARANTINE_SQL,
    "tokens": features.TOKENS_SQL,
    "content_tokens": features.CONTENT_TOKENS_SQL,
    "hashed_tf": features.HASHED_TF_SQL,
    "idf_weights": features.IDF_WEIGHTS_SQL,
    "tfidf": features.TFIDF_SQL,
    "unit_vectors": features.UNIT_VECTORS_SQL,
    "wide_features": features.WIDE_FEATURES_SQL,
    "clustering_export": features.WIDE_FEATURES_SQL,
    "column_extent": features.COLUMN_EXTENT_SQL,
    "rescaled_columns": features.RESCALED_COLUMNS_SQL,
    "pair_similarity": similarity.PAIR_SIMILARITY_SQL,
    "similarity_edges": similarity.SIMILARITY_EDGES_SQL,
    "wide_hash_similarity_edges": similarity.WIDE_HASH_SIMILARITY_EDGES_SQL,
    "related_articles": similarity.RELATED_ARTICLES_SQL,
    "shingle_join_pairs": similarity.SHINGLE_JOIN_PAIRS_SQL,
    "edge_export": similarity.EDGE_EXPORT_SQL,
    "graph_vertices": similarity.GRAPH_VERTICES_SQL,
    "transition_weights": similarity.TRANSITION_WEIGHTS_SQL,
    "pagerank": similarity.PAGERANK_SQL,
    "undirected_pagerank": similarity.UNDIRECTED_PAGERANK_SQL,
    "triangle_counts": similarity.TRIANGLE_COUNTS_SQL,
    "components": similarity.COMPONENTS_SQL,
    "vertex_report": similarity.VERTEX_REPORT_SQL,
    "graph_export": similarity.GRAPH_EXPORT_SQL,
    "similarity_graph_analysis": similarity.SIMILARITY_GRAPH_ANALYSIS_SQL,
    "live_word_weights": features.LIVE_WORD_WEIGHTS_SQL,
    "message_text": messages.MESSAGE_TEXT_SQL,
    "message_relay_extract": messages.MESSAGE_TEXT_SQL,
    "relay_quarantine": messages.RELAY_QUARANTINE_SQL,
    "message_tokens": messages.MESSAGE_TOKENS_SQL,
    "hashtag_tokens": messages.HASHTAG_TOKENS_SQL,
    "hashtag_counts": messages.HASHTAG_COUNTS_SQL,
    "stream_hashtag_totals": messages.HASHTAG_COUNTS_SQL,
    "stream_restart": messages.HASHTAG_COUNTS_SQL,
    "top_hashtags": messages.TOP_HASHTAGS_SQL,
    "watchlist_counts": messages.WATCHLIST_COUNTS_SQL,
    "watchlist_top": messages.WATCHLIST_TOP_SQL,
    "stream_leaderboard": messages.WATCHLIST_TOP_SQL,
    "hashtag_monitor": messages.HASHTAG_MONITOR_SQL,
    "hashtag_monitor_quarantine": messages.HASHTAG_MONITOR_QUARANTINE_SQL,
    "trending_hashtags": messages.TRENDING_HASHTAGS_SQL,
    "leaderboard_history": messages.LEADERBOARD_HISTORY_SQL,
    "article_mentions": conversations.ARTICLE_MENTIONS_SQL,
    "retweet_cascades": conversations.RETWEET_CASCADES_SQL,
    "tracked_messages": messages.TRACKED_MESSAGES_SQL,
    "tracked_hashtag_top": messages.TRACKED_HASHTAG_TOP_SQL,
    "first_match": messages.FIRST_MATCH_SQL,
    "term_counts": messages.TERM_COUNTS_SQL,
    "zero_filled_term_counts": messages.ZERO_FILLED_TERM_COUNTS_SQL,
    "stream_term_counts": messages.ZERO_FILLED_TERM_COUNTS_SQL,
    "live_term_counters": messages.ZERO_FILLED_TERM_COUNTS_SQL,
}
