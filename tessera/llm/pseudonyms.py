"""Format-preserving pseudonyms for personal data in texts.

Validated numbers, dates, addresses and secrets are replaced by others of the same format:
a card number stays a valid card number, a date a date (written without leading zeros if
the original had none). The replacement is a keyed
permutation (a Feistel network), so equal values get equal pseudonyms in all documents,
different values stay different, and only the key's holder can reverse them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt, prod
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import batches_of
from tessera.sources.tables import read_table

ROUNDS = 8
HEX = "0123456789abcdef"
#: Not a secret. Pass a key of your own where pseudonyms must not be reversible by others.
SAMPLE_KEY = b"tessera sample key"
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, kind: str, reverse: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``, another one for each ``kind`` and size.

    The network works on the smallest near-square rectangle that holds the range, and runs
    again while its result lies outside.
    """
    width = isqrt(max(0, size - 1)) + 1
    height = -(-size // width)

    def draw(step: int, half: int) -> int:
        data = f"{kind}|{size}|{step}|{half}".encode()
        return int.from_bytes(blake2b(data, key=key[:64], digest_size=32).digest(), "big")

    while True:
        left, right = divmod(value, width)
        for step in reversed(range(ROUNDS)) if reverse else range(ROUNDS):
            sign = -1 if reverse else 1
            if step % 2:
                left = (left + sign * draw(step, right)) % height
            else:
                right = (right + sign * draw(step, left)) % width
        value = left * width + right
        if value < size:
            return value


def permute_text(text: str, key: bytes, kind: str, reverse: bool = False) -> str:
    """Permute a string's ASCII letters and digits within their classes; other characters stay."""
    classes = [next((c for c in (digits, ascii_lowercase, ascii_uppercase) if ch in c), None) for ch in text]
    value = 0
    for ch, own in zip(text, classes, strict=True):
        if own:
            value = value * len(own) + own.index(ch)
    value = permute(value, prod(len(c) for c in classes if c), key, kind, reverse)
    out = []
    for ch, own in zip(reversed(text), reversed(classes), strict=True):
        if own:
            value, at = divmod(value, len(own))
            ch = own[at]
        out.append(ch)
    return "".join(reversed(out))


def luhn_digit(payload: str) -> str:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(payload)))
    return str(-total % 10)


def _refill(text: str, new_digits: str) -> str:
    """Put digits back between the separators of ``text``."""
    left = iter(new_digits)
    return "".join(next(left) if ch in digits else ch for ch in text)


def _card(text: str, key: bytes, reverse: bool) -> str | None:
    number = "".join(ch for ch in text if ch in digits)
    if luhn_digit(number[:-1]) != number[-1]:
        return None
    payload = permute_text(number[:-1], key, "card", reverse)
    return _refill(text, payload + luhn_digit(payload))


def _phone(text: str, key: bytes, reverse: bool) -> str | None:
    number = "".join(ch for ch in text if ch in digits)
    if not 8 <= len(number) <= 15:
        return None
    # The last ten digits are permuted, so a number keeps its pseudonym with or without its country's code.
    code = max(int(text.startswith("+")), len(number) - 10)
    return _refill(text, number[:code] + permute_text(number[code:], key, "phone", reverse))


def _social_security(text: str, key: bytes, reverse: bool) -> str | None:
    """Numbers that can have been issued map among themselves."""

    def issued(number: str) -> bool:
        area, group, serial = number.split("-")
        return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"

    if not issued(text):
        return None
    while True:
        text = permute_text(text, key, "social_security", reverse)
        if issued(text):
            return text


def _account(text: str, key: bytes, reverse: bool) -> str | None:
    """International bank account numbers keep their country and get the check digits that fit."""

    def remainder(number: str) -> int:
        return int("".join(str(int(ch, 36)) for ch in number[4:] + number[:4])) % 97

    number = text.replace(" ", "")
    if remainder(number) != 1:
        return None
    inside = permute_text(number[4:], key, "account", reverse)
    check = 98 - remainder(f"{number[:2]}00{inside}")
    left = iter(f"{number[:2]}{check:02}{inside}")
    return "".join(ch if ch == " " else next(left) for ch in text)


def _address(text: str, key: bytes, reverse: bool) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 2**32, key, "ip", reverse)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(order: str) -> Callable[[str, bytes, bool], str | None]:
    def replace(text: str, key: bytes, reverse: bool) -> str | None:
        parts = re.split(r"(\D)", text)
        fields = dict(zip(order, map(int, parts[::2]), strict=True))
        try:
            day = date(fields["y"], fields["m"], fields["d"]).toordinal()
        except ValueError:
            return None
        if not _FIRST_DAY <= day <= _LAST_DAY:
            return None
        new = date.fromordinal(_FIRST_DAY + permute(day - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key, "date", reverse))
        padded = all(len(p) > 1 for p in parts[::2])
        values = {"y": f"{new.year}", "m": f"{new.month:02}" if padded else f"{new.month}", "d": f"{new.day:02}" if padded else f"{new.day}"}
        return parts[1].join(values[f] for f in order)

    return replace


def _hex_digits(text: str) -> str | None:
    """The hexadecimal digits in the case of ``text``, or None if it has other letters or none at all."""
    own = {ch for ch in text if ch.isalnum()}
    return next((h for h in (HEX, HEX.upper()) if own and own <= set(h)), None)


def _secret(text: str, key: bytes, reverse: bool) -> str:
    """Hexadecimal secrets map among those of the same case, and all others among themselves."""
    alphabet = _hex_digits(text)
    while True:
        if alphabet:
            letters = [ch for ch in text if ch in alphabet]
            value = permute(int("".join(letters), 16), 16 ** len(letters), key, "hex", reverse)
            left = (alphabet[int(ch, 16)] for ch in f"{value:0{len(letters)}x}")
            text = "".join(next(left) if ch in alphabet else ch for ch in text)
        else:
            text = permute_text(text, key, "secret", reverse)
        if _hex_digits(text) == alphabet:
            return text


def _after(mark: str) -> Callable[[str, bytes, bool], str | None]:
    """Replace the secret that follows the first ``mark``, which stays."""

    def replace(text: str, key: bytes, reverse: bool) -> str | None:
        head, found, tail = text.partition(mark)
        return head + found + _secret(tail, key, reverse)

    return replace


def _access_key(text: str, key: bytes, reverse: bool) -> str | None:
    return text[:4] + permute_text(text[4:], key, "access_key", reverse)


def _service_key(text: str, key: bytes, reverse: bool) -> str | None:
    """Keys that begin with the name of their kind, which stays."""
    name = re.match(r"gh._|sk_[a-z]+_|Bearer ", text)[0]
    return name + permute_text(text[len(name) :], key, "service_key", reverse)


def _email(text: str, key: bytes, reverse: bool) -> str | None:
    name, _, host = text.rpartition("@")
    return permute_text(name, key, "email", reverse) + "@" + host


class Kind(NamedTuple):
    """A kind of value: where it may stand, and its pseudonym, or None if it isn't valid after all."""

    name: str
    pattern: str
    replace: Callable[[str, bytes, bool], str | None]


#: Where patterns overlap, the earlier kind is tried first.
KINDS = [
    # Only where no such character stands before, or every start in a long string would be tried.
    Kind("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _email),
    Kind("access_key", r"\bAKIA[A-Z0-9]{16}\b", _access_key),
    Kind("service_key", r"\b(?:gh[pousr]_[A-Za-z0-9]{36}|sk_(?:live|test)_[A-Za-z0-9]{24,64}|Bearer [A-Za-z0-9._~+/-]{20,2000})(?![A-Za-z0-9])", _service_key),
    Kind("account", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", _account),
    Kind("social_security", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", _social_security),
    Kind("password", r"\b(?i:password|passwd|pwd|secret|token|api_key)=[^\s&\"']+", _after("=")),
    Kind("quoted_secret", r"= \"(?:[0-9a-f]{24,}|[0-9A-F]{24,})\"", _after("\"")),
    Kind("date", r"(?<![\d.-])\d{4}-\d{1,2}-\d{1,2}(?![\d-])", _date("ymd")),
    Kind("date", r"(?<![\d.])\d{1,2}\.\d{1,2}\.\d{4}(?!\d|\.\d)", _date("dmy")),
    Kind("date", r"(?<![\d/])\d{1,2}/\d{1,2}/\d{4}(?![\d/])", _date("mdy")),
    Kind("ip", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)", _address),
    Kind("phone", r"(?<![\w+])\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\w)", _phone),
    Kind("phone", r"(?<![\w+])\+[2-9]\d{0,2}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,5}){2,3}(?!\w)", _phone),
    Kind("card", r"(?<![\w+])(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4} \d{6} \d{5})(?!\w)", _card),
    Kind("phone", r"(?<![\w+])\(\d{3}\) ?\d{3}-\d{4}(?!\w)", _phone),
    Kind("phone", r"(?<![\w+-])\d{3}-\d{3}-\d{4}(?![\w-])", _phone),
]


@lru_cache
def _pattern() -> re.Pattern:
    return re.compile("|".join(f"(?P<k{i}>{k.pattern})" for i, k in enumerate(KINDS)))


def replace_values(text: str, key: bytes, reverse: bool = False) -> tuple[str, list[str]]:
    """The text with pseudonyms, and the kinds of the values replaced, in order."""
    found: list[str] = []

    def one(match: re.Match) -> str:
        kind = KINDS[int(match.lastgroup[1:])]
        new = kind.replace(match[0], key, reverse)
        if new is None:
            return match[0]
        found.append(kind.name)
        return new

    return _pattern().sub(one, text), found


def _replace(key: bytes, text_col: str):
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in batches_of(whole, text_col):
                texts = batch.column(text_col)
                # Every kind has a digit, an @ or an = sign; texts without one pass untouched.
                open_ = pc.fill_null(pc.match_substring_regex(texts, "[0-9@=]"), False)
                done = [replace_values(t, key) for t in texts.filter(open_).to_pylist()]
                new = pc.replace_with_mask(texts, open_, pa.array([t for t, _ in done], texts.type))
                kinds = pc.replace_with_mask(
                    pa.array([""] * len(texts)), open_, pa.array([" ".join(k) for _, k in done], pa.string())
                )
                columns = [new if n == text_col else batch.column(n) for n in batch.schema.names]
                yield pa.RecordBatch.from_arrays([*columns, kinds], names=[*batch.schema.names, "_kinds"])

    return replace


def pseudonymise(docs: DataFrame, key: bytes = SAMPLE_KEY, text_col: str = "text", kinds_col: str | None = None) -> DataFrame:
    """``docs`` with pseudonyms in ``text_col``, all other columns and rows as they were.

    ``kinds_col`` names an extra column for the kinds of the values replaced, in order. Null
    and empty texts stay. Invalid values stay too, such as a date of 31 February
    or a long number whose check digit is wrong.
    """
    schema = T.StructType([*docs.schema.fields, T.StructField("_kinds", T.StringType())])
    done = docs.mapInArrow(_replace(key, text_col), schema)
    if not kinds_col:
        return done.drop("_kinds")
    return done.select(*docs.columns, F.filter(F.split("_kinds", " "), lambda k: k != "").alias(kinds_col))


def document_pseudonyms(spark: SparkSession, data_dir: str, key: bytes = SAMPLE_KEY) -> DataFrame:
    """Every document's text with personal data replaced, and what was replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key, kinds_col="replaced")
