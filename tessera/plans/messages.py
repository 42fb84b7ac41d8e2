"""Batch queries over the message workload: relay-line extraction, tokens, hashtags and watch lists.

Hashtag keys are exact: case, punctuation and invisible characters distinguish
them. Counts of delivered messages count every delivery; queries about messages
count each ``tweet_id`` once, since copies share their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import messages as m
from tessera.operators.graph import pagerank
from tessera.session import bounded_rows, broadcast_if_bounded, cut_lineage
from tessera.sources import tables
from tessera.sources.schemas import MESSAGE_DETAIL_FIELDS

#: Watch lists are kept by people. They may be this long where they are read on the driver (about 50 MB).
MAX_WATCH_TERMS = 1_000_000
#: Lists up to this length are broadcast to a join, longer ones are shuffled.
MAX_BROADCAST_TERMS = 100_000
DETAIL_FIELDS = MESSAGE_DETAIL_FIELDS


def watch_list(spark: SparkSession, data_dir: str, list_name: str) -> list[str]:
    """Terms of one watch list in position order (a configuration-sized list)."""
    rows = bounded_rows(tables.watch_terms(spark, data_dir, list_name).orderBy("position"), MAX_WATCH_TERMS, list_name)
    return [r["term"] for r in rows]


# Relay lines -----------------------------------------------------------------------------------


def extract_messages(lines: DataFrame) -> DataFrame:
    """``(line_no, text)`` for relay lines that carry a message; bad lines are skipped."""
    m.accept_repeated_keys(lines.sparkSession)
    return lines.select("line_no", m.relay_text(F.col("line")).alias("text")).where(F.col("text").isNotNull())


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, line, reason)`` for relay lines that carry no message text."""
    m.accept_repeated_keys(lines.sparkSession)
    return lines.select("line_no", "line", m.relay_reason(F.col("line")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of each raw relay line that carries a message, escapes resolved."""
    return extract_messages(tables.relay_lines(spark, data_dir))


def relay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay lines that yield no text, with the reason: empty, malformed, not_object or no_text."""
    return quarantine_lines(tables.relay_lines(spark, data_dir))


# Tokens and hashtags ---------------------------------------------------------------------------


def first_delivery(tweets: DataFrame, *cols: str) -> DataFrame:
    """``(tweet_id, *cols)`` taken from each message's earliest delivery.

    Rows equal in ``(tweet_id, received_at)`` are copies, so the earliest delivery
    is well defined even when later deliveries differ.
    """
    picked = tweets.groupBy("tweet_id").agg(F.min_by(F.struct(*cols), F.col("received_at")).alias("_first"))
    return picked.select("tweet_id", *[F.col(f"_first.{c}").alias(c) for c in cols])


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(tweet_id, pos, token)``: each message cut at space, line feed and carriage return."""
    msgs = tables.tweets(spark, data_dir).select("tweet_id", "received_at", "text")
    return first_delivery(msgs, "text").select("tweet_id", F.posexplode(m.message_tokens(F.col("text"))).alias("p", "token")).select(
        "tweet_id", (F.col("p") + 1).cast("int").alias("pos"), "token"
    )


def hashtag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(tweet_id, pos, hashtag)``: tokens containing '#', positioned among all tokens."""
    return message_tokens(spark, data_dir).where(m.is_hashtag(F.col("token"))).withColumnRenamed("token", "hashtag")


def count_hashtags(messages: DataFrame) -> DataFrame:
    """``(hashtag, hashtag_count)``: occurrences over all rows, repeats within a message too.

    The count is partially aggregated before the shuffle, so a dominant hashtag costs
    one row per map task.
    """
    return (
        messages.select(F.explode(m.hashtags(F.col("text"))).alias("hashtag"))
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("hashtag_count"))
    )


def top_k(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest counts, ties to the smaller hashtag by code point."""
    return counts.orderBy(F.desc("hashtag_count"), F.asc("hashtag")).limit(k)


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every hashtag token across all delivered messages."""
    return count_hashtags(tables.tweets(spark, data_dir).select("text"))


def top_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtag tokens across all delivered messages."""
    return top_k(hashtag_counts(spark, data_dir), k)


def count_watched(messages: DataFrame, terms: DataFrame) -> DataFrame:
    """Hashtag totals restricted to the terms of a watch list, matched exactly.

    Tokens are filtered against the list before counting, so the aggregate holds at
    most one group per term.
    """
    watched = broadcast_if_bounded(terms.select(F.col("term").alias("hashtag")).distinct(), MAX_BROADCAST_TERMS)
    tags = messages.select(F.explode(m.hashtags(F.col("text"))).alias("hashtag"))
    return tags.join(watched, "hashtag", "left_semi").groupBy("hashtag").agg(F.count(F.lit(1)).alias("hashtag_count"))


def watchlist_counts(spark: SparkSession, data_dir: str, list_name: str = "league10") -> DataFrame:
    """Running totals of hashtags exactly equal to a watch-list term; unseen terms absent."""
    return count_watched(tables.tweets(spark, data_dir).select("text"), tables.watch_terms(spark, data_dir, list_name))


def watchlist_top(spark: SparkSession, data_dir: str, list_name: str = "league10", k: int = 10) -> DataFrame:
    """Top ``k`` watch-list hashtags by total count."""
    return top_k(watchlist_counts(spark, data_dir, list_name), k)


# Tracked keywords ------------------------------------------------------------------------------


def tracked_messages(
    spark: SparkSession, data_dir: str, language: str = "en", list_name: str = "keywords"
) -> DataFrame:
    """``(tweet_id, user_id, text)``: distinct messages in ``language`` mentioning a tracked keyword.

    A token matches a keyword ``k`` when, lower-cased, it equals ``k``, ``#k`` or ``@k``.
    Each message is judged by its earliest delivery.
    """
    return track(tables.tweets(spark, data_dir), watch_list(spark, data_dir, list_name), language)


def track(tweets: DataFrame, keywords: list[str], language: str) -> DataFrame:
    """``(tweet_id, user_id, text)`` of the messages whose first delivery passes the filter.

    Deliveries that don't pass are shuffled as an id and a time only.
    """
    passes = (F.col("lang") == F.lit(language)) & m.mentions_any(F.col("text"), keywords)
    judged = tweets.select("tweet_id", "received_at", F.when(passes, F.struct("user_id", "text")).alias("passed"))
    return first_delivery(judged, "passed").where("passed IS NOT NULL").select("tweet_id", "passed.*")


def tracked_hashtag_top(
    spark: SparkSession, data_dir: str, language: str = "en", list_name: str = "keywords", k: int = 10
) -> DataFrame:
    """Top ``k`` hashtags among the messages that pass the language and keyword filter."""
    return top_k(count_hashtags(tracked_messages(spark, data_dir, language, list_name)), k)


# First-match tagging ---------------------------------------------------------------------------


def tag_first_match(messages: DataFrame, terms: list[str]) -> DataFrame:
    """Add ``hashtag``: the first list term contained in the text, else null."""
    return messages.withColumn("hashtag", m.first_contained(F.col("text"), terms))


def first_match(spark: SparkSession, data_dir: str, list_name: str = "first_match10") -> DataFrame:
    """``(tweet_id, hashtag)`` for every distinct message, null when no term matches.

    The term depends only on the text, which copies share, so it is computed before
    the de-duplication and only ``(tweet_id, hashtag)`` pairs are shuffled.
    """
    terms = watch_list(spark, data_dir, list_name)
    tagged = tag_first_match(tables.tweets(spark, data_dir).select("tweet_id", "received_at", "text"), terms)
    return first_delivery(tagged, "hashtag")


def first_deliveries(tweets: DataFrame) -> DataFrame:
    """``(tweet_id, detail)``: each message's fields from its earliest delivery."""
    detail = F.struct(*[F.col(c) for c in DETAIL_FIELDS])
    return tweets.groupBy("tweet_id").agg(F.min_by(detail, F.col("received_at")).alias("detail"))


def matched_messages(spark: SparkSession, data_dir: str, list_name: str = "first_match10") -> DataFrame:
    """``(tweet_id, detail, hashtag)`` for each message that matched a watch term.

    Only ``(tweet_id, received_at)`` pairs are shuffled to find each message's first
    delivery; whole rows move only for first deliveries that matched, which are
    tagged on the map side.
    """
    terms = watch_list(spark, data_dir, list_name)
    tweets = tables.tweets(spark, data_dir)
    firsts = tweets.groupBy("tweet_id").agg(F.min("received_at").alias("_first_at"))
    tagged = tag_first_match(tweets, terms).where(F.col("hashtag").isNotNull())
    chosen = tagged.join(
        firsts, (tagged["tweet_id"] == firsts["tweet_id"]) & (tagged["received_at"] == firsts["_first_at"]), "left_semi"
    )
    # Rows equal in (tweet_id, received_at) are copies; keep one.
    return chosen.dropDuplicates(["tweet_id"]).select(
        "tweet_id", F.struct(*[F.col(c) for c in DETAIL_FIELDS]).alias("detail"), "hashtag"
    )


def count_terms(tagged: DataFrame) -> DataFrame:
    """``(term, count)``: messages per first-match term, from ``(tweet_id, hashtag)`` rows."""
    return (
        tagged.where(F.col("hashtag").isNotNull())
        .groupBy(F.col("hashtag").alias("term"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def term_counts(spark: SparkSession, data_dir: str, list_name: str = "first_match10") -> DataFrame:
    """Number of messages tagged with each watch term; one term per message."""
    return count_terms(first_match(spark, data_dir, list_name))


def zero_fill(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """``(position, term, count)`` for every list entry, 0 for terms without messages."""
    return terms.join(counts, "term", "left").select(
        "position", "term", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def zero_filled_term_counts(spark: SparkSession, data_dir: str, list_name: str = "first_match10") -> DataFrame:
    """Every watch term in list order with its message count, zero when unseen."""
    counts = term_counts(spark, data_dir, list_name)
    return zero_fill(counts, tables.watch_terms(spark, data_dir, list_name)).orderBy("position")


def influential_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(user_id, pagerank, retweeters)``: message authors ranked by who retweets whom.

    A message counts once, as first delivered. An edge leads from an author to each other
    author they retweeted; retweets of unknown messages make none. Every author is ranked.
    """
    first = F.min_by(F.struct("user_id", "retweet_of"), "received_at").alias("m")
    # Stored, so that the retweets of a very popular message can be split in the join.
    posts = cut_lineage(tables.tweets(spark, data_dir).groupBy("tweet_id").agg(first).select("tweet_id", "m.*"))
    retweets = posts.where("retweet_of IS NOT NULL").select(F.col("user_id").alias("src"), F.col("retweet_of").alias("tweet_id"))
    edges = retweets.join(posts.select("tweet_id", F.col("user_id").alias("dst")), "tweet_id").where("src != dst")
    edges = cut_lineage(edges.select("src", "dst").distinct())
    ranks = pagerank(posts.select(F.col("user_id").alias("id")).distinct(), edges)
    retweeters = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("retweeters"))
    return ranks.join(retweeters, "id", "left").select(
        F.col("id").alias("user_id"), "pagerank", F.coalesce("retweeters", F.lit(0)).cast("long").alias("retweeters")
    )


# Reference SQL (DuckDB, over views named like the tables) -------------------------------------

_SPLIT_TOKENS = "list_filter(regexp_split_to_array(coalesce(text, ''), '[ \\n\\r]'), lambda x: x <> '')"

MESSAGE_TEXT_SQL = """
SELECT line_no, json_extract_string(line, '$.text') AS text
FROM relay_lines
WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND coalesce(json_type(line, '$.text'), '') = 'VARCHAR'
           ELSE false END
"""

RELAY_QUARANTINE_SQL = """
SELECT line_no, line,
       CASE WHEN regexp_full_match(line, '[ \\t\\n\\r\\f\\x0B]*') THEN 'empty'
            WHEN NOT json_valid(line) THEN 'malformed'
            WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
            ELSE 'no_text' END AS reason
FROM relay_lines
WHERE NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND coalesce(json_type(line, '$.text'), '') = 'VARCHAR'
               ELSE false END
"""

MESSAGE_TOKENS_SQL = f"""
WITH m AS (SELECT tweet_id, first(text ORDER BY received_at) AS text FROM tweets GROUP BY tweet_id),
     t AS (SELECT tweet_id, {_SPLIT_TOKENS} AS toks FROM m)
SELECT tweet_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM t
"""

HASHTAG_TOKENS_SQL = f"""
WITH m AS (SELECT tweet_id, first(text ORDER BY received_at) AS text FROM tweets GROUP BY tweet_id),
     t AS (SELECT tweet_id, {_SPLIT_TOKENS} AS toks FROM m),
     p AS (SELECT tweet_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM t)
SELECT tweet_id, pos, token AS hashtag FROM p WHERE contains(token, '#')
"""

HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, count(*) AS hashtag_count
FROM (SELECT unnest(list_filter({_SPLIT_TOKENS}, lambda x: contains(x, '#'))) AS hashtag FROM tweets)
GROUP BY hashtag
"""

TOP_HASHTAGS_SQL = f"""
SELECT hashtag, hashtag_count FROM ({HASHTAG_COUNTS_SQL})
ORDER BY hashtag_count DESC, hashtag ASC LIMIT 10
"""

WATCHLIST_COUNTS_SQL = f"""
SELECT c.hashtag, c.hashtag_count FROM ({HASHTAG_COUNTS_SQL}) c
WHERE c.hashtag IN (SELECT term FROM watchlists WHERE list_name = 'league10')
"""

WATCHLIST_TOP_SQL = f"""
SELECT hashtag, hashtag_count FROM ({WATCHLIST_COUNTS_SQL})
ORDER BY hashtag_count DESC, hashtag ASC LIMIT 10
"""

_WHITE_SPACE = "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"

TRACKED_MESSAGES_SQL = f"""
WITH kw AS (SELECT lower(term) AS k FROM watchlists WHERE list_name = 'keywords'),
     forms AS (SELECT k AS f FROM kw UNION SELECT '#' || k FROM kw UNION SELECT '@' || k FROM kw),
     hits AS (SELECT * FROM tweets
              WHERE lang = 'en'
                AND len(list_intersect(regexp_split_to_array(lower(coalesce(text, '')), '{_WHITE_SPACE}'),
                                       (SELECT list(f) FROM forms))) > 0)
SELECT DISTINCT tweet_id, user_id, text
FROM hits JOIN (SELECT tweet_id, min(received_at) AS received_at FROM tweets GROUP BY tweet_id) USING (tweet_id, received_at)
"""

TRACKED_HASHTAG_TOP_SQL = f"""
SELECT hashtag, count(*) AS hashtag_count
FROM (SELECT unnest(list_filter({_SPLIT_TOKENS}, lambda x: contains(x, '#'))) AS hashtag FROM ({TRACKED_MESSAGES_SQL}))
GROUP BY hashtag ORDER BY hashtag_count DESC, hashtag ASC LIMIT 10
"""

FIRST_MATCH_SQL = """
WITH m AS (SELECT tweet_id, first(text ORDER BY received_at) AS text FROM tweets GROUP BY tweet_id),
     terms AS (SELECT position, term FROM watchlists WHERE list_name = 'first_match10')
SELECT m.tweet_id, arg_min(terms.term, terms.position) AS hashtag
FROM m LEFT JOIN terms ON contains(m.text, terms.term)
GROUP BY m.tweet_id
"""

TERM_COUNTS_SQL = f"""
SELECT hashtag AS term, count(*) AS count FROM ({FIRST_MATCH_SQL}) WHERE hashtag IS NOT NULL GROUP BY hashtag
"""

ZERO_FILLED_TERM_COUNTS_SQL = f"""
SELECT w.position, w.term, coalesce(c.count, 0) AS count
FROM watchlists w LEFT JOIN ({TERM_COUNTS_SQL}) c ON c.term = w.term
WHERE w.list_name = 'first_match10'
"""

HASHTAG_MONITOR_SQL = f"""
WITH texts AS ({MESSAGE_TEXT_SQL}),
tags AS (SELECT unnest(list_filter({_SPLIT_TOKENS}, lambda x: contains(x, '#'))) AS hashtag FROM texts)
SELECT hashtag, count(*) AS hashtag_count FROM tags
WHERE hashtag IN (SELECT term FROM watchlists WHERE list_name = 'league10')
GROUP BY hashtag ORDER BY hashtag_count DESC, hashtag ASC LIMIT 10
"""

HASHTAG_MONITOR_QUARANTINE_SQL = f"SELECT reason, count(*) AS skipped FROM ({RELAY_QUARANTINE_SQL}) GROUP BY reason"

TRENDING_HASHTAGS_SQL = f"""
WITH tags AS (SELECT make_timestamp(CAST(floor(epoch(created_at) / 3600) * 3600000000 AS BIGINT)) AS hour,
                     unnest(list_filter({_SPLIT_TOKENS}, lambda x: contains(x, '#'))) AS hashtag FROM tweets),
     counts AS (SELECT hour, hashtag, count(*) AS hashtag_count FROM tags GROUP BY ALL),
     ranked AS (SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY hashtag_count DESC, hashtag) AS INTEGER) AS position,
                       hashtag, hashtag_count FROM counts)
SELECT * FROM ranked WHERE position <= 10
"""

LEADERBOARD_HISTORY_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(received_at AS DATE) AS day FROM tweets),
     tags AS (SELECT CAST(received_at AS DATE) AS day,
                     unnest(list_filter({_SPLIT_TOKENS}, lambda x: contains(x, '#'))) AS hashtag FROM tweets),
     totals AS (SELECT days.day, hashtag, count(*) AS hashtag_count FROM days JOIN tags ON tags.day <= days.day
                WHERE hashtag IN (SELECT term FROM watchlists WHERE list_name = 'league10') GROUP BY ALL),
     ranked AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY hashtag_count DESC, hashtag) AS INTEGER) AS position,
                       hashtag, hashtag_count FROM totals)
SELECT * FROM ranked WHERE position <= 10
"""
