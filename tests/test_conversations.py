"""Mentions of articles and retweet cascades against plain loops. All messages are made up for the tests."""

import random

from pyspark.sql import functions as F

from tessera.operators.forest import roots_of
from tessera.plans.conversations import cascades, count_mentions, phrases


def test_long_chains_end_at_their_root_and_circles_nowhere(spark):
    chain = [(n, n + 1) for n in range(300)]
    circle = [(1000, 1001), (1001, 1002), (1002, 1000), (1003, 1000), (1004, 1004)]
    star = [(n, 300) for n in range(2000, 2050)]
    got = {r.id: (r.root, r.depth) for r in roots_of(spark.createDataFrame(chain + circle + star, "id long, parent long")).collect()}
    assert got == {n: (300, 300 - n) for n in range(300)} | {n: (300, 1) for n in range(2000, 2050)}
    assert roots_of(spark.createDataFrame([], "id long, parent long")).count() == 0


def test_cascades_equal_a_plain_walk(spark):
    draw = random.Random(5)
    rows = [(n, draw.randrange(12), draw.choice([None, draw.randrange(230), draw.randrange(230)])) for n in range(200)]
    of = {n: (user, up) for n, user, up in rows}
    expected = {}
    for n, user, _ in rows:
        at, depth = n, 0
        while of[at][1] in of and depth <= len(of):
            at, depth = of[at][1], depth + 1
        if 0 < depth <= len(of):
            expected.setdefault(at, []).append((user, depth))
    got = cascades(spark.createDataFrame(rows, "tweet_id long, user_id long, retweet_of long")).collect()
    assert {tuple(r) for r in got} == {
        (root, of[root][0], len(all_), len({u for u, _ in all_}), max(d for _, d in all_)) for root, all_ in expected.items()
    }


def test_titles_are_mentioned_as_whole_words_in_any_case(spark):
    articles = [("1", "Red Fox"), ("2", "red fox"), ("3", "Fox"), ("4", "?!"), ("5", "Ärger im Büro"), ("1", "Red Fox"), ("6", "Red Fox Red")]
    texts = ["A RED, fox! red fox", "#Redfox foxes", "ÄRGER im büro: fox", None, "", "red\nFOX-red"]
    got = count_mentions(spark.createDataFrame(articles, "id string, title string"), spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {tuple(r) for r in got.collect()} == {("1", "Red Fox", 2), ("2", "red fox", 2), ("3", "Fox", 3), ("5", "Ärger im Büro", 1), ("6", "Red Fox Red", 2)}
    assert count_mentions(spark.createDataFrame([], "id string, title string"), spark.createDataFrame([("fox",)], "text string")).count() == 0


def test_only_runs_that_start_like_a_title_are_formed_and_once_a_message(spark):
    draw = random.Random(3)
    said = [[draw.choice("abcd") for _ in range(draw.randrange(9))] for _ in range(60)]
    openings = [("a", 1), ("a", 3), ("b", 2), ("z", 1)]
    frame = spark.createDataFrame(openings, "word string, length int").select(F.xxhash64("word").alias("opening"), "length")
    got = sorted(r.phrase for r in phrases(spark.createDataFrame([(w,) for w in said], "words array<string>"), frame).collect())
    runs = [{" ".join(w[i : i + n]) for first, n in openings for i in range(len(w) - n + 1) if w[i] == first} for w in said]
    assert got == sorted(run for found in runs for run in found)
