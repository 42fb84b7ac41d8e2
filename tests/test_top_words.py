"""The bounded summary of the most used words against exact counts. The messages are made up for the tests."""

import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.streaming.io import file_stream, latest_batch
from tessera.streaming.top_words import message_words, start_top_words

DRAW = random.Random(9)
# Common words late, rare ones everywhere, and one stream in which every word occurs once.
SKEWED = [["w" + "abcdefghij"[min(9, int(DRAW.expovariate(0.4)))] if DRAW.random() < part else f"x{'abcdefghijklmnopqrstuvwxyz'[i % 26]}{'qrstuvwxyz'[i // 26 % 10]}"
           for i in range(900)] for part in (0.1, 0.5, 0.9)]
FLAT = [[f"{a}{b}zz" for a in "bcdfghjklm" for b in "bcdfghjklm"]]


@pytest.mark.parametrize(("drops", "counters"), [(SKEWED, 40), (FLAT, 12)])
def test_estimates_keep_their_bounds(spark, drops, counters):
    work, k, true = tempfile.mkdtemp(prefix="words-"), 10, Counter()
    landing = os.path.join(work, "landing")
    for drop in drops:
        true.update(drop)
        rows = [(" ".join(drop[i : i + 9]),) for i in range(0, len(drop), 9)]
        spark.createDataFrame(rows, "text string").coalesce(1).write.mode("append").parquet(landing)
        start_top_words(file_stream(spark, landing, spark.createDataFrame([], "text string").schema), work + "/out", work + "/ck", k, counters)
        listed = latest_batch(spark, work + "/out/top").orderBy("position").collect()
        error = true.total() / (counters + 1)
        assert [r.position for r in listed] == list(range(1, k + 1))
        assert all(0 <= true[r.word] - r.estimate <= error for r in listed)
        least = min(true[r.word] for r in listed)
        assert all(n <= least + 2 * error for w, n in true.items() if w not in {r.word for r in listed})
        assert latest_batch(spark, work + "/out/summary").count() == min(counters, len(true))


def test_links_and_stop_words_are_left_out(spark):
    df = spark.createDataFrame([("The Café http://a.b/word\thttps://x (https://kept) don't GO2go",), (None,)], "text string")
    assert [r[0] for r in df.select(message_words(F.col("text"))).collect()] == [["caf", "https", "kept", "go", "go"], []]
