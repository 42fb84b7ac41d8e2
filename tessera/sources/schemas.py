"""Explicit schemas of the workload's tables, so no read has to infer one."""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ARTICLES = StructType(
    [
        StructField("id", StringType()),
        StructField("url", StringType()),
        StructField("title", StringType()),
        StructField("text", StringType()),
        StructField("corpus", StringType()),
    ]
)

# The fields of one extracted article as the extractor writes them in JSON lines.
ARTICLE_JSON = StructType(
    [
        StructField("id", StringType()),
        StructField("url", StringType()),
        StructField("title", StringType()),
        StructField("text", StringType()),
        StructField("corpus", StringType()),
    ]
)

CORPUS_DIRS = StructType(
    [
        StructField("corpus", StringType()),
        StructField("label", IntegerType()),
        StructField("path_glob", StringType()),
    ]
)

TWEETS = StructType(
    [
        StructField("tweet_id", LongType()),
        StructField("created_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("user_id", LongType()),
        StructField("screen_name", StringType()),
        StructField("lang", StringType()),
        StructField("text", StringType()),
        StructField("retweet_of", LongType()),
        StructField("source_app", StringType()),
    ]
)

#: Fields of a message as a tagged-message consumer receives them (its delivery time excluded).
MESSAGE_DETAIL_FIELDS = ("tweet_id", "created_at", "user_id", "screen_name", "lang", "text", "retweet_of", "source_app")

RELAY_LINES = StructType(
    [
        StructField("line_no", LongType()),
        StructField("received_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

ARTICLE_LINES = StructType(
    [
        StructField("line_no", LongType()),
        StructField("file", StringType()),
        StructField("line", StringType()),
    ]
)

LINK_EDGES = StructType([StructField("source", LongType()), StructField("target", LongType())])

WATCHLISTS = StructType(
    [
        StructField("entry_id", LongType()),
        StructField("list_name", StringType()),
        StructField("position", IntegerType()),
        StructField("term", StringType()),
    ]
)

LABELLED_CORPUS = StructType(
    [
        StructField("id", StringType()),
        StructField("title", StringType()),
        StructField("text", StringType()),
        StructField("corpus", StringType()),
        StructField("label", IntegerType()),
        StructField("has_words", BooleanType()),
    ]
)

TABLES = {
    "articles": ARTICLES,
    "corpus_dirs": CORPUS_DIRS,
    "tweets": TWEETS,
    "relay_lines": RELAY_LINES,
    "article_lines": ARTICLE_LINES,
    "link_edges": LINK_EDGES,
    "watchlists": WATCHLISTS,
}
