"""Long watch lists: the index finds what trying every term finds, in about the time of a short list.

Messages and terms are made up for the tests.
"""

import random
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.functions import messages as m
from tessera.functions.term_index import TermIndex
from tessera.plans import messages as plans


def by_trial(text, terms):
    return None if text is None else next((t for t in terms if t in text), None)


@pytest.mark.parametrize("letters", ["ab", "abcé#😀"])
def test_index_equals_trying_every_term(letters):
    draw = random.Random(letters)

    def word(most):
        return "".join(draw.choice(letters) for _ in range(draw.randrange(most)))

    for least in (0, 1, 5):
        terms = [t for t in (word(14) for _ in range(80)) if len(t) >= least]
        texts = [draw.choice([None, word(60), word(8), word(200)]) for _ in range(300)]
        column = pa.array(texts)
        want = [by_trial(t, terms) for t in texts]
        assert TermIndex(terms).first(column).to_pylist() == want
        assert TermIndex(terms).first(column.slice(7, 100)).to_pylist() == want[7:107]
    assert TermIndex(["a"]).first(pa.array([], pa.string())).to_pylist() == []
    assert TermIndex(["a"]).first(pa.array([None, ""], pa.string())).to_pylist() == [None, None]


def test_terms_that_share_their_beginning():
    terms = [f"#Season2026Game{i}" for i in range(100_000)]
    assert TermIndex(terms).first(pa.array(["go #Season2026Game77777!", "#Season2026Gam"])).to_pylist() == ["#Season2026Game7", None]


def test_ten_times_ten_thousand_terms_cost_less_than_twice_ten(spark, small_dir):
    tweets = spark.read.parquet(f"{small_dir}/tweets.parquet").select("text")
    texts = tweets.crossJoin(spark.range(400).select("id")).select(F.concat_ws(" ", "text", "id").alias("text")).repartition(4).cache()
    texts.count()
    few = ["#nothing%d" % i for i in range(9)] + ["#LeagueNight"]
    many = [f"#nothing{i}x" for i in range(99_999)] + ["#LeagueNight"]

    def seconds(check):
        taken = []
        for _ in range(3):
            start = time.perf_counter()
            found = texts.select(check.alias("hit")).groupBy().agg(F.count(F.when(F.col("hit").isNotNull() & (F.col("hit").cast("string") != "false"), 1))).first()[0]
            taken.append(time.perf_counter() - start)
        return min(taken), found

    text = F.col("text")
    for column in (m.first_contained, m.mentions_any):
        short, hits = seconds(column(text, few))
        long, same = seconds(column(text, many))
        assert same == hits > 0
        assert long < 2 * short + 0.5, (column.__name__, short, long)


def test_only_listed_tokens_stay(spark):
    df = spark.createDataFrame([(["#a", "b", "é", "#a"],), ([],), (["b"],)], "v array<string>").coalesce(1)
    for more in ([], [f"x{i}" for i in range(100)]):
        kept = [r[0] for r in df.select(m.only_listed(F.col("v"), ["é", "#a", None, *more])).collect()]
        assert kept == [["#a", "é", "#a"], [], []]
    assert [r[0] for r in df.select(m.only_listed(F.col("v"), [])).collect()] == [[], [], []]


def test_tracked_messages_are_judged_by_their_first_delivery(spark):
    rows = [
        (1, "2026-10-01 00:00:00", 7, "en", "no word"), (1, "2026-10-01 00:00:05", 7, "en", "hawks now"),
        (2, "2026-10-01 00:00:00", 7, "fr", "hawks"), (2, "2026-10-01 00:00:05", 7, "en", "hawks"),
        (3, "2026-10-01 00:00:09", 8, "en", "later"), (3, "2026-10-01 00:00:01", 8, "en", "#Hawks first"),
        (4, "2026-10-01 00:00:00", 9, None, "hawks"), (5, "2026-10-01 00:00:00", 9, "en", None),
    ]
    tweets = spark.createDataFrame(rows, "tweet_id long, received_at string, user_id long, lang string, text string")
    assert [tuple(r) for r in plans.track(tweets, ["Hawks"], "en").collect()] == [(3, 8, "#Hawks first")]
