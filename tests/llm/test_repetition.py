"""Repeated passages against a quadratic search."""

import random
import re
from collections import Counter

from tessera.llm.repetition import judge_repetition, measure_repetition

WORD = r"[^\x20\x09-\x0D]+"


def brute_force(text):
    text = text or ""
    words = re.findall(WORD, text)
    n = len(words)
    windows = Counter(tuple(words[i : i + 5]) for i in range(n - 4))
    twice = {j for i in range(n - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    longest, covered = 0, set()
    for i in range(n):
        for j in range(n):
            size = 0
            while i != j and max(i, j) + size < n and words[i + size] == words[j + size]:
                size += 1
            if size >= 10:
                longest = max(longest, size)
                covered |= set(range(i, i + size))
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice), longest, len(covered))


def test_counts_equal_brute_force(documents):
    rng = random.Random(3)
    texts = [None, "", "  \n ", "a", "a b c d e " * 7, "x " * 45, "one word é\n\ntwo\ntwo\n two"]
    for _ in range(40):
        texts.append(" ".join(rng.choices("abcé", k=rng.randrange(40))) + rng.choice(["", "\n"]) + " ".join(rng.choices(["ab#", "c\n", "d"], k=20)))
    rows = measure_repetition(documents(list(enumerate(texts)))).collect()
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.longest_repeat, r.repeated_words)
        assert got == brute_force(texts[r.doc_id])
        assert sum(s.words for s in r.repeats) == r.repeated_words


def test_verdicts(documents):
    def run(start, n):
        return " ".join(f"w{i}" for i in range(start, start + n))

    texts = {1: run(0, 200), 2: "too short", 3: run(0, 20) * 3, 4: run(0, 55) + " " + run(100, 900) + " " + run(0, 55), 5: run(0, 12) + " " + run(100, 900) + " " + run(0, 12)}
    rows = {r.doc_id: (r.base_failed, r.kept) for r in judge_repetition(measure_repetition(documents(list(texts.items())))).collect()}
    assert rows == {1: (False, True), 2: (True, False), 3: (True, False), 4: (False, False), 5: (False, True)}


def test_long_text_and_empty_table(documents):
    row = measure_repetition(documents([(1, "word " * 300_000)])).first()
    assert (row.n_words, row.longest_repeat, row.repeated_words) == (300_000, 299_999, 300_000)
    assert measure_repetition(documents([])).collect() == []
