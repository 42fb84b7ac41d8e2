"""Language identification by cross-parsing.

A text is parsed into the longest phrases that occur in a language's sample, from left to
right. A text in that language needs few phrases, since much of it has been seen before.
The number of phrases times the logarithm of the sample's size, per byte of text,
estimates the cross-entropy; the language with the lowest wins.

The sample's suffix automaton knows all its substrings. A missing transition ends the
phrase, and the next one begins with the same byte. With those moves written into its
table, parsing is a plain walk, done for many blocks of text at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import batches_of, text_bytes
from tessera.sources.tables import read_table

#: Bytes of labelled text that each language's automaton is built from, and rows they are drawn from.
SAMPLE_BYTES, SAMPLE_ROWS = 60_000, 400
#: Slices of a language, by text hash, that the rows are drawn from in parallel.
SLICES = 64
#: Texts are parsed in blocks of so many bytes; a phrase doesn't run over a block's end.
BLOCK = 1024
UNKNOWN = "und"


def letters(text: Column) -> Column:
    """Lower-case text with everything but letters turned into single spaces, empty if it has no letter.

    Marks such as accents belong to the letter before them; on their own they are no letters.
    """
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+", " "))
    return F.when(words.rlike(r"\p{L}"), words).otherwise("")


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``data``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in data:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = new
            at = link[at]
        if at >= 0:
            to = moves[at][byte]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at >= 0 and moves[at].get(byte) == to:
                    moves[at][byte] = copy
                    at = link[at]
        last = new
    return moves


@dataclass
class CrossParser:
    """Parse tables of several languages over shared classes of bytes.

    ``table[state * classes + byte class]`` is the next state, times two, plus one if the
    move ends a phrase. Class 0 stays where it is and pads short blocks.
    """

    languages: list[str]
    byte_class: np.ndarray
    classes: int
    table: np.ndarray
    roots: np.ndarray
    cost: np.ndarray

    @classmethod
    def fit(cls, samples: dict[str, bytes]) -> CrossParser:
        languages = sorted(samples)
        seen = sorted(set(b"".join(samples.values())))
        byte_class = np.full(256, len(seen) + 1, dtype=np.uint8 if len(seen) < 254 else np.uint16)
        byte_class[seen] = np.arange(1, len(seen) + 1)
        classes, tables, roots, base = len(seen) + 2, [], [], 0
        for language in languages:
            moves = suffix_automaton(samples[language])
            # One more state follows bytes that the sample lacks: each is a phrase of its own.
            lost = len(moves)
            moves.append({})
            table = np.zeros((len(moves), classes), dtype=np.int64)
            again = np.full(classes, (base + lost) * 2 + 1)
            for byte, to in moves[0].items():
                again[byte_class[byte]] = (base + to) * 2 + 1
            table[:] = again
            table[0] = (base + lost) * 2  # the first phrase is counted from the start
            for state, own in enumerate(moves):
                for byte, to in own.items():
                    table[state, byte_class[byte]] = (base + to) * 2
            table[:, 0] = (base + np.arange(len(moves))) * 2
            tables.append(table.astype(np.int32))
            roots.append(base)
            base += len(moves)
        cost = np.array([np.log(max(2, len(samples[x]))) for x in languages])
        return cls(languages, byte_class, classes, np.concatenate(tables).ravel(), np.array(roots), cost)

    def phrases(self, data: np.ndarray, bounds: np.ndarray, blocks_at_once: int = 8192) -> np.ndarray:
        """Phrases of each text in each language."""
        sizes = np.diff(bounds)
        counts = -(-sizes // BLOCK)
        text = np.repeat(np.arange(len(sizes)), counts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = bounds[text] + nth * BLOCK
        width = np.minimum(BLOCK, bounds[text + 1] - start)
        order = np.argsort(-width, kind="stable")
        out = np.zeros((len(sizes), len(self.languages)), dtype=np.int64)
        classes = np.append(self.byte_class[data], np.zeros(BLOCK, self.byte_class.dtype))
        for i in range(0, len(order), blocks_at_once):
            some = order[i : i + blocks_at_once]
            widths = width[some]
            steps = classes[start[some][None, :] + np.arange(widths[0])[:, None]]
            steps[np.arange(widths[0])[:, None] >= widths[None, :]] = 0
            for k, root in enumerate(self.roots):
                state = np.full(len(some), root, dtype=np.int32)
                ended = np.ones(len(some), dtype=np.int32)
                for step in steps:
                    move = self.table.take(state * self.classes + step)
                    ended += move & 1
                    state = move >> 1
                out[:, k] += np.bincount(text[some], ended, len(sizes)).astype(np.int64)
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score: how much the runner-up's cost exceeds the winner's."""
        data, bounds = text_bytes(texts)
        size = np.diff(bounds)
        cost = self.phrases(data, bounds) * self.cost / np.maximum(size, 1)[:, None]
        best = cost.argmin(axis=1)
        ranked = np.sort(cost, axis=1)
        second = ranked[:, min(1, ranked.shape[1] - 1)]
        score = np.where(size > 0, 1 - ranked[:, 0] / np.maximum(second, 1e-12), 0.0) if ranked.shape[1] > 1 else (size > 0) * 1.0
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, size, strict=True)], score


def fit_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES
) -> CrossParser | None:
    """Learn every language named in ``lang_col`` from a bounded sample of its texts; None without any.

    Each slice of a language gives its texts of smallest hash, ``sample_rows`` in all, so the
    sample is spread over the table and repeatable. Equal shares of them, ``sample_bytes``
    together, form the language's sample.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), letters(F.col(text_col)).alias("text")).where("lang IS NOT NULL AND text != ''")
    # Opening passages ten times as long as needed make up for languages with few texts.
    rows = rows.select("lang", F.xxhash64("text").alias("hash"), F.substring("text", 1, 10 * sample_bytes // sample_rows).alias("text"))
    slice_ = F.pmod("hash", F.lit(SLICES))
    place = F.row_number().over(Window.partitionBy("lang", slice_).orderBy("hash", "text"))
    texts: dict[str, list[str]] = {}
    for row in rows.withColumn("place", place).where(F.col("place") <= -(-sample_rows // SLICES)).collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    samples = {
        lang: " ".join(t[: max(1, sample_bytes // len(own))] for t in sorted(own)).encode()[:sample_bytes] for lang, own in texts.items()
    }
    return CrossParser.fit(samples) if samples else None


def _predict(parser):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_of(whole, "_letters"):
                languages, score = parser.value.predict(batch.column("_letters"))
                kept = [n for n in batch.schema.names if n != "_letters"]
                columns = [*[batch.column(n) for n in kept], pa.array(languages, pa.string()), pa.array(score, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "lang_pred", "score"])

    return predict


def identify_languages(docs: DataFrame, parser: CrossParser | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), replacing columns of those names.

    The score is the part by which the winner's cost lies below the next language's. A
    text that is null or has no letter gets ``und`` and 0; so does every text if there was
    nothing to learn from. On a tie the language first in alphabetical order wins. Whole
    texts are parsed; only letters count, case doesn't.
    """
    plain = docs.drop("lang_pred", "score")
    if parser is None:
        return plain.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    schema = T.StructType([*plain.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(parser)
    return plain.withColumn("_letters", letters(F.col(text_col))).mapInArrow(_predict(shared), schema)


def is_held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, by checksum of the id, is never learnt from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def with_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text has no language: null texts and texts without a letter.

    A document whose ``lang`` is null gets the language that its text was found to be in.
    """
    parser = fit_languages(docs.where(~is_held_out()))
    # As one column the documents pass through whole, whatever their columns are called.
    found = identify_languages(docs.select(F.struct(*docs.columns).alias("_doc")), parser, "_doc.text")
    known = {"lang": F.coalesce("_doc.lang", "lang_pred")}
    return found.where(F.col("lang_pred") != UNKNOWN).select([known.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in docs.columns])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labels of those not held out."""
    docs = read_table(spark, data_dir, "documents")
    parser = fit_languages(docs.where(~is_held_out()))
    narrow = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_languages(narrow, parser).select("doc_id", "held_out", "lang_pred", "score")
