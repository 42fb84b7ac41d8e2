"""Passages that repeat over and over: runs of words with a short period, found word by word.

Two equal words that lie a lag apart form a cell of a diagonal; along a run of that period
the diagonal goes on. While the words of a text pass by once, each word's nearest earlier
occurrence lengthens the match at its lag, and a diagonal that ends after enough words is
reported at once. A frequent word occurs at many lags, so a word is sought together with the
words before it: four in all for lags up to 4, eight for lags up to 8, and so on. Within a run
of lag ``q``, the nearest occurrence of ``q`` words or more is the one at lag ``q``. One
diagonal per width of context is active, and a word costs at most one step per width, however
often it occurs.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.words import batches_of, hash_words, mix, text_bytes

#: A run has at least so many words, and so many times its period.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Words of the narrowest context. The next ones are twice as wide each.
NARROWEST = 4

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def periodic_runs(words: Sequence[Hashable], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, length, period)`` of every run as soon as it ends.

    A run is a stretch that no neighbouring word extends, with its smallest period.
    ``min_words`` is 6 or more and ``min_periods`` 4 or more, which makes the nearest
    occurrences sufficient.
    """
    if min_words < MIN_WORDS or min_periods < MIN_PERIODS:
        raise ValueError(f"runs have at least {MIN_WORDS} words and {MIN_PERIODS} periods")
    n = len(words)
    farthest, own = n // min_periods, list(range(n))
    # Per width: last place of each context, each place's first equal one, active lag and the place it began.
    seen, first, lags, since = [{}], [own.copy()], [0], [0]
    entered = bytearray(n)

    def ended(level: int, end: int) -> Iterator[tuple[int, int, int]]:
        lag, begin = lags[level], since[level] - (NARROWEST << level) + 1 - lags[level]
        lags[level] = 0
        if end - begin >= max(min_words, min_periods * lag):
            yield begin, end - begin, lag

    deepest = 0
    for i, context in enumerate(zip(*(words[k:] for k in range(NARROWEST)), strict=False), NARROWEST - 1):
        level, width = 0, NARROWEST
        while True:
            places = seen[level]
            before = places.get(context, -n)
            places[context] = i
            lag = i - before
            if lag != lags[level]:
                if lags[level]:
                    yield from ended(level, i)
                if lag <= width and (width < 2 * lag or not level):
                    lags[level], since[level] = lag, i
            if lag > farthest or width >= farthest:
                break
            # Twice the context is named by the first places of its halves. An earlier
            # occurrence enters the wider level only now that something near matches it.
            name = first[level]
            name[i] = name[before]
            level += 1
            if level == len(seen):
                seen.append({})
                first.append(own.copy())
                lags.append(0)
                since.append(0)
            if entered[before] < level:
                entered[before] = level
                if before >= 2 * width - 1:
                    seen[level][name[before - width] * n + name[before]] = before
            if i < 2 * width - 1:
                level -= 1
                break
            entered[i] = level
            context = name[i - width] * n + name[i]
            width *= 2
        for wider in range(level + 1, deepest + 1):
            if lags[wider]:
                yield from ended(wider, i)
        deepest = level
    for level in range(deepest + 1):
        if lags[level]:
            yield from ended(level, n)


def may_repeat(texts: pa.Array) -> np.ndarray:
    """Which texts can hold a run at all, told from the narrowest contexts alone.

    In a run of period up to 4, contexts recur at such a lag at least twice in a row; in any
    other run they recur at least twelve times in a row. Most texts do neither.
    """
    words, _, bounds = hash_words(*text_bytes(texts))
    out, n = np.zeros(len(texts), dtype=bool), len(words)
    if n <= NARROWEST:
        return out | (n > 0)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    contexts = text[NARROWEST - 1 :].astype(np.uint64)
    for k in range(NARROWEST):
        contexts = mix(contexts + words[k : n - NARROWEST + 1 + k])
    order = np.argsort(contexts, kind="stable")
    same = contexts[order[1:]] == contexts[order[:-1]]
    lag = np.full(n, n)
    lag[order[1:][same] + NARROWEST - 1] = (order[1:] - order[:-1])[same]
    for most, row in ((NARROWEST, 2), (n - 1, 3 * NARROWEST)):
        count = np.concatenate([[0], np.cumsum(lag <= most)])
        out[text[row - 1 :][count[row:] - count[:-row] == row]] = True
    return out


def collapse(words: Sequence[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, each run cut down to its first period."""
    if not runs:
        return b" ".join(words)
    dropped = bytearray(len(words))
    for start, length, period in runs:
        dropped[start + period : start + length] = b"\1" * (length - period)
    return b" ".join([w for w, gone in zip(words, dropped, strict=True) if not gone])


def _find(text_at: int, min_words: int, min_periods: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_of(whole, whole.schema.names[text_at]):
                found, collapsed = [], []
                texts = batch.column(text_at)
                for text, open_ in zip(texts.cast(pa.binary()).to_pylist(), may_repeat(texts), strict=True):
                    words = (text or b"").split()  # bytes are split at ASCII white space only
                    runs = sorted(periodic_runs(words, min_words, min_periods), key=lambda run: (run[0], run[2])) if open_ else []
                    found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
                    collapsed.append(collapse(words, runs))
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                columns = [c for k, c in enumerate(batch.columns) if k != text_at]
                names = [c for k, c in enumerate(batch.schema.names) if k != text_at]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(found, kind), pa.array(collapsed, pa.binary()).cast(pa.string())], names=[*names, "runs", "collapsed"]
                )

    return find


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``(id_col, runs, collapsed)`` for every document.

    ``runs`` lists the text's periodic runs as ``(start, length, period)`` in words, by start,
    then period. ``collapsed`` is the text with each run cut down to its first period and
    single spaces between words. Words are cut at ASCII white space. A null or empty text
    has no runs and collapses to an empty text. Rows are judged one by one, so repeated and
    null ids keep their rows.
    """
    narrow = docs.select(docs[id_col], docs[text_col].alias("_text"))
    schema = T.StructType([narrow.schema[0], T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
    return narrow.mapInArrow(_find(1, min_words, min_periods), schema)
