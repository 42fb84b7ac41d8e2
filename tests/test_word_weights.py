"""Word weights kept up to date equal those of all newest versions. The articles are made up for the tests."""

import json
import math
import os
import random
import tempfile
from collections import Counter

from tessera.sources.schemas import ARTICLE_LINES
from tessera.streaming import jobs


def expected(lines):
    newest = {}
    for _, _, line in sorted(lines):
        try:
            article = json.loads(line)
            newest[article["id"]] = article["text"]
        except ValueError:
            continue
    df = Counter(w for text in newest.values() for w in set((text or "").split()))
    return {w: (n, round(math.log((len(newest) + 1) / (n + 1)), 9)) for w, n in df.items()}


def test_newer_versions_replace_older_ones(spark):
    draw = random.Random(2)
    lines = []
    for n in range(60):
        text = draw.choice([None, "", " ".join(draw.choices(["red", "green", "blue", "cyan", "pink"], k=3)), f"only{'abcdefghij'[n % 10]}"])
        lines.append((n, "AA/wiki_00", json.dumps({"id": str(draw.randrange(25)), "text": text}) if n % 9 else '{"id": "cut'))
    draw.shuffle(lines)
    work = tempfile.mkdtemp(prefix="weights-")
    landing, seen = os.path.join(work, "landing"), []
    for drop in (lines[:20], lines[20:45], lines[45:], lines[:5]):
        seen += drop
        spark.createDataFrame(drop, ARTICLE_LINES).coalesce(1).write.mode("append").parquet(landing)
        got = {r.word: (r.df, round(r.idf, 9)) for r in jobs.word_weights_job(spark, landing, work).collect()}
        assert got == expected(seen)
