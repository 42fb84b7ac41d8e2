"""Secrets in texts: known forms by pattern, all other random strings by their tokens.

A subword vocabulary packs several characters of a word or name into each token, but finds
nothing to pack in a random string. So a long string with few characters per token is a
likely key or password. Digests, numbers and names made of words are random-looking strings
without a secret and are left out first.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tokens import SPLIT
from tessera.llm.words import batches_of
from tessera.sources.tables import read_table

#: Known forms, in the order in which spans with equal starts are listed.
KNOWN = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
#: Fewest characters of an assigned value and of an access key.
MIN_VALUE, MIN_ACCESS = 6, 20
#: Other strings count from this length on, if they have at most so many characters per token.
MIN_RANDOM, MAX_CHARS_PER_TOKEN = 20, 1.8

_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{MIN_RANDOM},}}={{0,2}}")
_WORD = r"(?:[A-Z]?[a-z]+|[A-Z]+|\d+)"
#: Digests by their lengths, universally unique ids, numbers and dates, and words joined into a name.
_HARMLESS = re.compile(
    rf"(?:[0-9a-f]{{32}}|[0-9a-f]{{40}}|[0-9a-f]{{56}}|[0-9a-f]{{64}}|[0-9a-f]{{96}}|[0-9a-f]{{128}}"
    rf"|[0-9A-F]{{32}}|[0-9A-F]{{40}}|[0-9A-F]{{56}}|[0-9A-F]{{64}}|[0-9A-F]{{96}}|[0-9A-F]{{128}}"
    rf"|sha(?:256|384|512)-[A-Za-z0-9+/]+={{0,2}}"
    rf"|[0-9A-Fa-f]{{8}}(?:-[0-9A-Fa-f]{{4}}){{3}}-[0-9A-Fa-f]{{12}}"
    rf"|[\d+/_-]+={{0,2}}|[+/_-]*{_WORD}(?:[+/_-]+{_WORD})+[+/_-]*={{0,2}})"
)
#: Texts without any of these hold nothing to look at.
_HINT = rf"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA|[A-Za-z0-9+/_-]{{{MIN_RANDOM}}}"
#: Very long strings are encoded in parts.
_PART = 1024


@lru_cache(maxsize=1)
def _vocabulary(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs}, special_tokens={})


def chars_per_token(text: str, vocabulary: tiktoken.Encoding) -> float:
    parts = [text[k : k + _PART] for k in range(0, len(text), _PART)]
    return len(text) / max(1, sum(len(vocabulary.encode_ordinary(p)) for p in parts))


def find_secrets(text: str, vocabulary: tiktoken.Encoding, max_ratio: float = MAX_CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in the text, by start, then kind, in characters."""
    spans = []
    for order, (kind, pattern) in enumerate(KNOWN.items()):
        for match in pattern.finditer(text):
            if (kind != "assign" or len(match[2]) >= MIN_VALUE) and (kind != "access" or len(match[0]) >= MIN_ACCESS):
                spans.append((match.start(), order, kind, match.end()))
    known = sorted((start, end) for start, _, _, end in spans)
    at, reach = 0, 0
    for match in _CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < match.end():
            reach = max(reach, known[at][1])
            at += 1
        if reach > match.start() or _HARMLESS.fullmatch(match[0]):
            continue  # part of a secret found already, or none
        if chars_per_token(match[0], vocabulary) <= max_ratio:
            spans.append((match.start(), len(KNOWN), "random", match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def _scan(ranks, max_ratio: float):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for whole in batches:
            for batch in batches_of(whole, "_text"):
                texts = batch.column("_text")
                open_ = pc.fill_null(pc.match_substring_regex(texts, _HINT), False).to_pylist()
                found = [
                    [dict(zip(("kind", "start", "end"), span, strict=True)) for span in find_secrets(text.as_py(), vocabulary, max_ratio)] if look else []
                    for text, look in zip(texts, open_, strict=True)
                ]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=[batch.schema.names[0], "secrets"])

    return scan


def scan_secrets(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", max_ratio: float = MAX_CHARS_PER_TOKEN
) -> DataFrame:
    """``(id_col, secrets)`` for every document, ``secrets`` as ``(kind, start, end)`` in characters.

    Kinds: ``assign`` (a value given to a password, token or key), ``access`` (access key
    ids), ``hex`` (24 hexadecimal digits or more) and ``random`` (any other string with at
    most ``max_ratio`` characters per token that no other span touches). ``ranks_path`` is a
    tiktoken file of a vocabulary for the languages of the texts. Null and empty texts have
    no secrets. Rows are judged one by one, so repeated and null ids keep their rows.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    narrow = docs.select(docs[id_col], docs[text_col].alias("_text"))
    spans = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    return narrow.mapInArrow(_scan(ranks, max_ratio), T.StructType([narrow.schema[0], T.StructField("secrets", spans)]))


def document_secrets(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their places, and all places.

    The vocabulary defaults to ``byte_bpe_multi_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = scan_secrets(read_table(spark, data_dir, "documents"), ranks_path)


    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KNOWN]
    return found.select("doc_id", *counts, F.sha2(places(of(*KNOWN)), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
