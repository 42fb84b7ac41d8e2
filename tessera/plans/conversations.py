"""What messages talk about and how they spread: mentioned articles and retweet cascades.

A message is a distinct ``tweet_id``, taken whole from its earliest delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.forest import roots_of
from tessera.plans.messages import first_delivery
from tessera.session import broadcast_if_bounded, cut_lineage
from tessera.sources import tables

#: A word starts with a letter or digit and goes on with letters, marks and digits.
WORD = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*"
#: Up to so many titles are broadcast, as hashes of the whole and of the first word.
MAX_BROADCAST_TITLES = 4_000_000


def spoken_words(text: Column) -> Column:
    """The lower-cased words of a text in any script; punctuation, '#' and '@' fall away."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def phrases(messages: DataFrame, openings: DataFrame) -> DataFrame:
    """``(phrase)``: each message's distinct runs of consecutive ``words`` that start like a title and are as long.

    ``openings`` has the hash of a title's first word (``opening``) and the title's ``length``
    in words. The words of a run are joined by spaces.
    """
    # An outer explode, as Spark filters the input of any other by a second search for the words.
    starts = messages.select("words", F.posexplode_outer("words").alias("pos", "word")).withColumn("opening", F.xxhash64("word"))
    last = F.col("pos") + F.col("length")
    runs = starts.join(openings, "opening").where(last <= F.size("words"))
    phrase = F.array_join(F.slice("words", F.col("pos") + 1, F.col("length")), " ")
    # A run that was said before ends before the last word of this one.
    before = F.concat(F.lit(" "), F.array_join(F.slice("words", F.lit(1), last - 1), " "), F.lit(" "))
    said_before = F.contains(before, F.concat(F.lit(" "), phrase, F.lit(" ")))
    return runs.where((F.array_position("words", F.col("word")) > F.col("pos")) | ~said_before).select(phrase.alias("phrase"))


def count_mentions(articles: DataFrame, messages: DataFrame) -> DataFrame:
    """``(id, title, messages)``: how many of ``messages`` (``text``) mention each article's title.

    All words of the title must follow one another in the text. Runs of words that are no
    title are dropped where they arise, by hashes of the first word and of the whole; the
    counts are then joined by the words.
    """
    titled = articles.select("id", "title").dropDuplicates(["id"]).withColumn("words", spoken_words(F.col("title"))).where("size(words) > 0")
    opening = F.xxhash64(F.col("words")[0]).alias("opening")
    titled = cut_lineage(titled.select("id", "title", opening, F.size("words").alias("length"), F.array_join("words", " ").alias("phrase")))
    openings = broadcast_if_bounded(titled.select("opening", "length").distinct(), MAX_BROADCAST_TITLES)
    hashes = broadcast_if_bounded(titled.select(F.xxhash64("phrase").alias("hash")).distinct(), MAX_BROADCAST_TITLES)
    words = messages.where("text IS NOT NULL").select(spoken_words(F.col("text")).alias("words"))
    known = phrases(words, openings).withColumn("hash", F.xxhash64("phrase")).join(hashes, "hash", "left_semi")
    counts = known.groupBy("phrase").agg(F.count(F.lit(1)).alias("messages"))
    return titled.join(counts, "phrase").select("id", "title", "messages")


def article_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages mention each encyclopedia article by its title; articles never mentioned are left out."""
    texts = first_delivery(tables.tweets(spark, data_dir).select("tweet_id", "received_at", "text"), "text")
    return count_mentions(tables.articles(spark, data_dir), texts)


def cascades(messages: DataFrame) -> DataFrame:
    """``(tweet_id, user_id, retweets, authors, depth)`` of each original, from ``(tweet_id, user_id, retweet_of)``.

    A retweet of a retweet belongs to the first message of the chain. A message that
    retweets an unknown one is an original itself. Circles have no original.
    """
    messages = cut_lineage(messages)
    parents = messages.select(F.col("tweet_id").alias("parent"))
    links = messages.where("retweet_of IS NOT NULL").select(F.col("tweet_id").alias("id"), F.col("retweet_of").alias("parent"))
    found = roots_of(links.join(parents, "parent", "left_semi"))
    by_author = found.join(messages.select(F.col("tweet_id").alias("id"), "user_id"), "id").groupBy("root", "user_id").agg(
        F.count(F.lit(1)).alias("retweets"), F.max("depth").alias("depth")
    )
    spread = by_author.groupBy(F.col("root").alias("tweet_id")).agg(
        F.sum("retweets").alias("retweets"), F.count(F.lit(1)).alias("authors"), F.max("depth").alias("depth")
    )
    return spread.join(messages.select("tweet_id", "user_id"), "tweet_id").select("tweet_id", "user_id", "retweets", "authors", "depth")


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each original message spread: its retweets at any remove, their authors and the longest chain."""
    return cascades(first_delivery(tables.tweets(spark, data_dir), "user_id", "retweet_of"))


# Reference SQL (DuckDB, over views named like the tables) -------------------------------------

ARTICLE_MENTIONS_SQL = f"""
WITH m AS (SELECT tweet_id, arg_min(coalesce(text, ''), received_at) AS text FROM tweets GROUP BY tweet_id),
     spoken AS (SELECT ' ' || array_to_string(regexp_extract_all(lower(text), '{WORD}'), ' ') || ' ' AS words FROM m),
     titles AS (SELECT id, any_value(title) AS title FROM articles GROUP BY id),
     wanted AS (SELECT id, title, array_to_string(regexp_extract_all(lower(title), '{WORD}'), ' ') AS phrase FROM titles),
     counts AS (SELECT phrase, count(*) AS messages
                FROM (SELECT DISTINCT phrase FROM wanted WHERE phrase <> '') JOIN spoken ON contains(words, ' ' || phrase || ' ')
                GROUP BY phrase)
SELECT id, title, messages FROM wanted JOIN counts USING (phrase)
"""

RETWEET_CASCADES_SQL = """
WITH RECURSIVE m AS (
    SELECT tweet_id, r.user_id AS user_id, r.retweet_of AS retweet_of
    FROM (SELECT tweet_id, arg_min({'user_id': user_id, 'retweet_of': retweet_of}, received_at) AS r FROM tweets GROUP BY tweet_id)),
  spread AS (
    SELECT tweet_id AS root, tweet_id, user_id, 0 AS depth FROM m
    WHERE retweet_of IS NULL OR retweet_of NOT IN (SELECT tweet_id FROM m)
    UNION ALL
    SELECT root, m.tweet_id, m.user_id, depth + 1 FROM spread JOIN m ON m.retweet_of = spread.tweet_id)
SELECT root AS tweet_id, any_value(user_id) FILTER (depth = 0) AS user_id, count(*) - 1 AS retweets,
       count(DISTINCT user_id) FILTER (depth > 0) AS authors, max(depth) AS depth
FROM spread GROUP BY root HAVING count(*) > 1
"""
