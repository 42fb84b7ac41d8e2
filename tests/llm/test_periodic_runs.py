"""Periodic runs against a search of every start and period."""

import random

import pyarrow as pa
import pytest

from tessera.llm.periodic_runs import collapse, find_periodic_runs, may_repeat, periodic_runs


def every_run(words, min_words=6, min_periods=4):
    n, runs = len(words), set()
    for q in range(1, n // min_periods + 1):
        start = None
        for i in range(q, n + 1):
            if i < n and words[i] == words[i - q]:
                start = i - q if start is None else start
            elif start is not None:
                runs.add((start, i - start, q))
                start = None
    smallest = {}
    for start, length, q in runs:
        if length >= max(min_words, min_periods * q) and not any(
            p < q and s <= start and s + size >= start + length for s, size, p in runs
        ):
            smallest[start, length] = q
    return sorted((s, size, q) for (s, size), q in smallest.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_equals_search_of_all_diagonals(letters):
    draw = random.Random(letters)
    for _ in range(400):
        words = [draw.randrange(letters) for _ in range(draw.randrange(60))]
        for _ in range(draw.randrange(3)):
            period = [draw.randrange(letters + 1) for _ in range(draw.randrange(1, 12))]
            at = draw.randrange(len(words) + 1)
            words[at:at] = (period * 7)[: draw.randrange(len(period) * 7)]
        runs = every_run(words)
        assert sorted(periodic_runs(words)) == runs, words
        around = ["a b c d e f g", " ".join(map(str, words)), None, "0 0 0 0"]
        assert may_repeat(pa.array(around))[1] or not runs


def test_long_periods_and_runs_are_found_while_words_pass():
    words = [f"w{i}" for i in range(300)] * 5 + ["end"] + ["x"] * 1000
    found = periodic_runs(words)
    assert next(found) == (0, 1500, 300)
    assert list(found) == [(1501, 1000, 1)]


def test_equal_words_take_few_steps_each():
    assert list(periodic_runs(["no"] * 200_000)) == [(0, 200_000, 1)]


def test_collapse_keeps_the_first_period():
    words = b"say ha ho ha ho ha ho ha ho bye".split()
    assert collapse(words, list(periodic_runs(words))) == b"say ha ho bye"


def test_odd_rows(spark):
    rows = [(1, None, "a"), (1, "", "a"), (None, " \t", None), (4, "la la " * 6, "b"), (4, "la la " * 6, "b"), (5, "one", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = find_periodic_runs(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        (None, [], ""), (1, [], ""), (1, [], ""), (4, [(0, 6, 1)], "la la"), (4, [(0, 6, 1)], "la la"), (5, [], "one"),
    ]
    assert find_periodic_runs(docs.limit(0)).count() == 0
