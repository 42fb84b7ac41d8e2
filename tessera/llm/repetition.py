"""Quality rule against repetition inside a text, by suffix arrays.

The suffix array of a text's words puts equal passages side by side; the longest common
prefix of neighbours gives each position's longest passage that occurs elsewhere in the
text. Passages of some length are united, and a text fails if they cover too much of it
or if one of them is too long. Many texts share one suffix array, with no match across.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import SPACE, batches_of, hash_words, mix, text_bytes
from tessera.sources.tables import read_table

#: Shortest repeated passage that counts, most of the text it may cover, longest one allowed (words).
MIN_REPEAT, MAX_COVERED, MAX_REPEAT = 10, 0.15, 50
#: Basic rules: fewest words of a text, and most words within repeated five-word windows, in percent.
MIN_WORDS, WINDOW, MAX_WINDOW_PERCENT = 10, 5, 20

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def suffix_ranks(words: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Ranks of all positions by their first 1, 2, 4, ... words; the last ones order whole suffixes.

    Positions have equal ranks if those words are equal and lie in the same text. Only
    positions that still share their rank are sorted again, so ordinary texts soon finish.
    """
    n = len(words)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = bounds[1:][text]
    keys = mix(words + mix(text.astype(np.uint64) + np.uint64(1)))
    rank, at, group = np.zeros(n, dtype=np.int64), np.arange(n), np.zeros(n, dtype=np.int64)
    levels, size = [], 1
    while len(at):
        order = np.argsort(keys, kind="stable")
        at, keys, group = at[order], keys[order], group[order]
        new = np.ones(len(at), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        # A rank is the place of the first of its equals, so ranks of settled positions stay.
        first = np.ones(len(at), dtype=bool)
        first[1:] = group[1:] != group[:-1]
        places = np.arange(len(at))
        inside = places - np.maximum.accumulate(np.where(first, places, 0))
        lead = np.maximum.accumulate(np.where(new, places, 0))
        rank[at] = group + inside[lead]
        levels.append(rank.astype(np.int32) if n < 2**31 else rank.copy())
        last = np.append(new[1:], True)
        shared = ~(new & last)
        at = at[shared]
        group = rank[at]
        after = at + size
        keys = group * (n + 2) + np.where(after < end[at], rank[np.minimum(after, n - 1)] + 1, 0)
        size *= 2
    return levels


def longest_repeats(words: np.ndarray, bounds: np.ndarray, least: int = WINDOW) -> np.ndarray:
    """For each position, the words of its longest passage that also begins elsewhere in its text.

    Passages under ``least`` words count as 0.
    """
    n = len(words)
    longest = np.zeros(n, dtype=np.int64)
    levels = suffix_ranks(words, bounds) if n else []
    known = least.bit_length() - 1
    if len(levels) <= known:
        return longest
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[levels[-1]] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    near = levels[known][a] == levels[known][b]
    a, b = a[near], b[near]
    end = np.repeat(bounds[1:], np.diff(bounds))[a]
    common = np.zeros(len(a), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        open_ = np.maximum(a, b) + common < end
        equal = levels[k][np.where(open_, a + common, 0)] == levels[k][np.where(open_, b + common, 0)]
        common += np.where(open_ & equal, 1 << k, 0)
    common[common < least] = 0
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def _covered(start: np.ndarray, length: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in one of the spans."""
    edges = np.bincount(start, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    return np.cumsum(edges)[:n] > 0


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _measure(min_repeat: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_of(whole, "text"):
                data, text_bounds = text_bytes(batch.column("text"))
                words, _, bounds = hash_words(data, text_bounds)
                n, longest = len(words), longest_repeats(words, bounds, min(WINDOW, min_repeat))
                at = np.flatnonzero(longest >= WINDOW)
                windows = _covered(at, np.full(len(at), WINDOW), n)
                at = np.flatnonzero(longest >= min_repeat)
                repeated = _covered(at, longest[at], n)
                # Spans are united within a text only: a span may begin where another text ends.
                begins = repeated.copy()
                begins[1:] &= ~repeated[:-1]
                own = bounds[:-1][np.diff(bounds) > 0]
                begins[own] = repeated[own]
                first = np.flatnonzero(begins)
                stop = np.append(first[1:], n)
                inside = np.concatenate([[0], np.cumsum(repeated)])
                span_text = np.searchsorted(bounds, first, "right") - 1
                spans = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(first, bounds), pa.int32()),
                    pa.StructArray.from_arrays(
                        [pa.array(first - bounds[span_text]), pa.array(inside[stop] - inside[first])], names=["start", "words"]
                    ),
                )
                peak = np.zeros(len(bounds) - 1, dtype=np.int64)
                np.maximum.at(peak, np.searchsorted(bounds, at, "right") - 1, longest[at])
                visible = ((data & 0xC0) != 0x80) & ~SPACE[data]
                columns = {
                    "n_words": np.diff(bounds),
                    "word_chars": _sums(visible, text_bounds),
                    "n_symbols": _sums(_SYMBOL[data], text_bounds),
                    "n_repeat_words": _sums(windows, bounds),
                    "longest_repeat": peak,
                    "repeated_words": _sums(repeated, bounds),
                }
                kept = [c for c in batch.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c) for c in kept], *[pa.array(c, pa.int64()) for c in columns.values()], spans],
                    names=[*kept, *columns, "repeats"],
                )

    return measure


def measure_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_repeat: int = MIN_REPEAT) -> DataFrame:
    """Word counts of every text and the passages of ``min_repeat`` words or more that it repeats.

    Columns: ``id_col``, ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_repeat_words`` (words in five-word windows that occur twice), ``longest_repeat``,
    ``repeated_words`` (words covered by repeated passages) and ``repeats``, the united
    passages as ``(start, words)``. Words are cut at ASCII white space. A null text counts
    as an empty one.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    lines = F.filter(F.split(F.col(text_col), "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeats = F.coalesce(F.size(lines) - F.size(F.array_distinct(lines)), F.lit(0)).cast("long")
    return (
        docs.select(F.col(id_col).alias("id"), F.when(F.col(text_col).isNull(), 0).otherwise(repeats).cast("long").alias("n_dup_lines"), F.col(text_col).alias("text"))
        .mapInArrow(
            _measure(min_repeat),
            f"id {kind}, n_dup_lines long, n_words long, word_chars long, n_symbols long, n_repeat_words long, "
            "longest_repeat long, repeated_words long, repeats array<struct<start: long, words: long>>",
        )
        .withColumnRenamed("id", id_col)
    )


def judge_repetition(measured: DataFrame, max_covered: float = MAX_COVERED, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """``measured`` with ``base_failed`` (too short, or too many repeated windows) and ``kept``."""
    short = F.col("n_words") < MIN_WORDS
    windows = 100 * F.col("n_repeat_words") > MAX_WINDOW_PERCENT * F.col("n_words")
    tame = (F.col("repeated_words") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_repeat)
    return measured.withColumn("base_failed", short | windows).withColumn("kept", ~F.col("base_failed") & tame)


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the repetition rule for every document."""
    judged = judge_repetition(measure_repetition(read_table(spark, data_dir, "documents")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "longest_repeat", "repeated_words")
