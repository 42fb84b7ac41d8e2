"""Column expressions for message text: relay-line parsing, tokens, hashtags and term matching."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tessera.functions.shipping import ship_by_value
from tessera.functions.term_index import TermIndex

ship_by_value(__name__)

# Characters that end a message token: space, line feed and carriage return.
# Tabs and other white space stay inside tokens.
TOKEN_SEPARATORS = "[ \\n\\r]"

# White space of any kind (Unicode White_Space), for keyword tracking.
ANY_WHITE_SPACE = "(?U)\\s+"

#: Up to so many terms are tried on each text one by one; longer lists are indexed.
FEW_TERMS = 64


def message_tokens(text: Column) -> Column:
    """Cut a message at every space, line feed and carriage return; drop empty pieces.

    Null text gives an empty array. Case, punctuation and invisible characters are kept.
    """
    pieces = F.split(F.coalesce(text, F.lit("")), TOKEN_SEPARATORS)
    return F.filter(pieces, lambda t: t != F.lit(""))


def is_hashtag(token: Column) -> Column:
    """A hashtag is any token with a '#' anywhere in it."""
    return token.contains("#")


def hashtags(text: Column) -> Column:
    """The hashtag tokens of a message, in text order, repeats kept."""
    return F.filter(message_tokens(text), is_hashtag)


def text_array(values: Sequence[str]) -> Column:
    """An array of constant texts as a single expression, so that long lists don't slow down planning."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def only_listed(tokens: Column, values: Sequence[str]) -> Column:
    """Those ``tokens`` of an array that equal one of ``values``, order and repeats kept.

    Long lists become a hash table in the Python workers, so a token takes about as long for
    a list of any length.
    """
    values = sorted({v for v in values if v is not None})
    if len(values) <= FEW_TERMS:
        return F.filter(tokens, lambda t: t.isin(values) if values else F.lit(False))
    listed = pa.array(values, pa.string())

    def keep(lists: pa.Array) -> pa.Array:
        flat = lists.flatten()
        hit = pc.is_in(flat, value_set=listed.cast(flat.type))
        row = pc.filter(pc.list_parent_indices(lists), hit).to_numpy()
        bounds = np.searchsorted(row, np.arange(len(lists) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), flat.filter(hit).cast(pa.string()))

    return F.arrow_udf(keep, "array<string>")(tokens)


def tracked_forms(keywords: Sequence[str]) -> list[str]:
    """Lower-cased keyword forms a token may take: bare, '#'-prefixed and '@'-prefixed."""
    forms = []
    for k in keywords:
        if k is None:
            continue
        k = k.lower()
        forms.extend([k, "#" + k, "@" + k])
    return sorted(set(forms))


def mentions_any(text: Column, keywords: Sequence[str]) -> Column:
    """True when some white-space token, lower-cased, equals a keyword or its # / @ form.

    Trailing punctuation keeps a token from matching, as an exact service filter would.
    """
    forms = tracked_forms(keywords)
    if not forms:
        return F.lit(False)
    tokens = F.split(F.lower(F.coalesce(text, F.lit(""))), ANY_WHITE_SPACE)
    return F.size(only_listed(tokens, forms)) > 0


def first_contained(text: Column, terms: Sequence[str]) -> Column:
    """The first term, in list order, that occurs in ``text`` as a case-sensitive substring.

    Null when none does or the text is null. List order beats text order. Long lists are
    searched through a :class:`TermIndex`, which takes about as long for any number of terms.
    """
    terms = [t for t in terms if t is not None]
    if len(terms) <= FEW_TERMS:
        return F.get(F.filter(text_array(terms), lambda term: F.contains(text, term)), 0)
    index = TermIndex(terms)

    def first(texts: pa.Array) -> pa.Array:
        return index.first(texts)

    return F.arrow_udf(first, "string")(text)


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session's JSON parser take objects that repeat a key, which are valid JSON."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def relay_variant(line: Column) -> Column:
    """Parse a raw relay line as JSON into a VARIANT; null unless the whole line is one JSON value.

    The parser stops behind the first value. Text after it can't be valid both inside an
    object and inside an array, so a line is parsed in either. Jobs call
    :func:`accept_repeated_keys` first.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}")))
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    return F.when(listed.isNotNull() & (F.trim(line, F.lit(" \t\n\r")) != ""), F.variant_get(inside, "$.v", "variant"))


def relay_text(line: Column) -> Column:
    """Text of a relay line: the top-level ``text`` field when it is a JSON string, else null.

    Escapes (``\\n``, ``\\t``, ``\\uXXXX``) are resolved by the JSON parser, so escaped
    and raw non-ASCII spell the same text.
    """
    v = relay_variant(line)
    text_value = F.variant_get(v, "$.text", "variant")
    return F.when(F.schema_of_variant(text_value) == F.lit("STRING"), F.try_variant_get(v, "$.text", "string"))


def relay_reason(line: Column) -> Column:
    """Why a relay line yields no text: 'empty', 'malformed', 'not_object' or 'no_text'.

    Null for lines that do yield text.
    """
    v = relay_variant(line)
    text_value = F.variant_get(v, "$.text", "variant")
    return (
        F.when(F.trim(line, F.lit(" \t\n\r\f\u000b")) == F.lit(""), F.lit("empty"))
        .when(v.isNull(), F.lit("malformed"))
        .when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not_object"))
        .when(F.coalesce(F.schema_of_variant(text_value), F.lit("")) != F.lit("STRING"), F.lit("no_text"))
    )
