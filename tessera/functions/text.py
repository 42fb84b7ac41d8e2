"""Column expressions for article text: words, stop words and hash buckets.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default English stop-word list of Spark MLlib's StopWordsRemover (181 words,
# in the library's own order). Matching ignores case, as the remover does by default.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by", "for",
    "with", "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under",
    "again", "further", "then", "once", "here", "there", "when", "where", "why", "how", "all",
    "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don",
    "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd",
    "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't", "weren't",
    "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't",
    "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's", "let's",
    "ought", "that's", "there's", "what's", "when's", "where's", "who's", "why's", "would",
)

#: Default number of hash buckets of the term-frequency features.
DEFAULT_NUM_FEATURES = 20


def words(text: Column) -> Column:
    """Lower-case the text (full Unicode rules) and cut it into runs of ASCII letters a-z.

    Null, empty or letterless text gives an empty array, never null. Accented and
    non-Latin letters separate words, so ``café`` gives ``caf``.
    """
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit("[a-z]+"), 0)


def without_stop_words(word_list: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words, keeping order and repeats (unlike ``array_except``).

    Words are compared lower-cased, so the check ignores case.
    """
    lowered = tuple(sorted({w.lower() for w in stop_words}))
    return F.filter(word_list, lambda w: ~F.lower(w).isin(*lowered))


def hash_bucket(term: Column, num_features: int = DEFAULT_NUM_FEATURES) -> Column:
    """Bucket of a term: non-negative remainder of Spark SQL's 32-bit Murmur3 ``hash``.

    ``hash`` is Murmur3 x86-32 with seed 42, in which each byte after the last whole
    4-byte block is mixed as a block of its own; that is the bucket recipe of the
    hashed term-frequency features.
    """
    return F.pmod(F.hash(term), F.lit(num_features))


def hash_buckets(word_list: Column, num_features: int = DEFAULT_NUM_FEATURES) -> Column:
    """Map every word of an array to its bucket, keeping order and repeats."""
    return F.transform(word_list, lambda w: hash_bucket(w, num_features))


def has_words(text: Column) -> Column:
    """True when the lower-cased text holds at least one run of ASCII letters."""
    return F.coalesce(F.lower(text).rlike("[a-z]"), F.lit(False))
