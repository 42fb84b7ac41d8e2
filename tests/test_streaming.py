"""Streams drained over landed files equal their batch queries, also across a restart.

The messages are made up for the tests.
"""

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tessera.plans import messages as plans
from tessera.sources.schemas import TWEETS
from tessera.streaming import jobs

BASE = datetime(2026, 10, 1)
TEXTS = ["#NBA  #NBA go #nba", "a#b #NBA, #Rockets", "#NBA\n#WeTheNorth", "#data and #Rockets", None, "", "#database #data"]


def rows(start, n):
    out = []
    for i in range(start, start + n):
        t = TEXTS[i % len(TEXTS)]
        out.append((i, BASE, BASE + timedelta(seconds=i), 7, "u", "en", t, None, "app"))
        if i % 3 == 0:
            out.append((i, BASE, BASE + timedelta(seconds=i + 2), 7, "u", "en", t, None, "app"))
    return out


def land(spark, landing, batch):
    spark.createDataFrame(batch, TWEETS).coalesce(1).write.mode("append").parquet(landing)


def test_totals_resume_after_stop(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    land(spark, landing, rows(0, 10))
    first = {r["hashtag"]: r["hashtag_count"] for r in jobs.hashtag_totals_job(spark, landing, work, snapshot_every=2).collect()}
    land(spark, landing, rows(10, 12))
    land(spark, landing, rows(22, 5))
    land(spark, landing, rows(27, 0))
    final = {r["hashtag"]: r["hashtag_count"] for r in jobs.hashtag_totals_job(spark, landing, work, snapshot_every=2).collect()}
    assert os.path.isdir(os.path.join(work, "totals", "snapshots", "batch_id=1"))
    everything = spark.createDataFrame(rows(0, 27), TWEETS)
    batch = {r["hashtag"]: r["hashtag_count"] for r in plans.count_hashtags(everything).collect()}
    assert final == batch
    assert first != final


def test_counters_and_tagging_equal_batch(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    land(spark, landing, rows(0, 9))
    land(spark, landing, rows(9, 9))
    terms_list = ["#data", "#Rocket", "#NBA", "#lol"]
    terms = spark.createDataFrame(list(enumerate(terms_list, 1)), "position int, term string")
    counters = sorted(tuple(r) for r in jobs.live_term_counters_job(spark, landing, terms, work).collect())
    everything = spark.createDataFrame(rows(0, 18), TWEETS)
    tagged = plans.tag_first_match(everything, terms_list)
    firsts = plans.first_delivery(tagged, "hashtag")
    want = sorted(tuple(r) for r in plans.zero_fill(plans.count_terms(firsts), terms).collect())
    assert counters == want
    emitted = spark.read.parquet(os.path.join(work, "live", "tagged"))
    assert emitted.count() == emitted.select("tweet_id").distinct().count() == firsts.where(F.col("hashtag").isNotNull()).count()
    assert "received_at" not in emitted.select("detail.*").columns


def test_counters_over_two_drops(spark):
    from tessera.streaming import tagging
    from tessera.streaming.io import file_stream, latest_batch

    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    land(spark, landing, rows(0, 9))
    land(spark, landing, rows(9, 9))
    terms_list = ["#data", "#Rocket", "#NBA", "#lol"]
    terms = spark.createDataFrame(list(enumerate(terms_list, 1)), "position int, term string")
    sink = os.path.join(work, "out")
    tagging.start_counters(
        file_stream(spark, landing, TWEETS), terms, terms_list, sink, os.path.join(work, "ck")
    )
    got = sorted(tuple(r) for r in latest_batch(spark, sink).collect())
    everything = spark.createDataFrame(rows(0, 18), TWEETS)
    firsts = plans.first_delivery(plans.tag_first_match(everything, terms_list), "hashtag")
    want = sorted(tuple(r) for r in plans.zero_fill(plans.count_terms(firsts), terms).collect())
    assert got == want


def test_empty_input_gives_empty_results(spark):
    terms = spark.createDataFrame([(1, "#a")], "position int, term string")
    runs = {
        "totals": lambda landing, work: jobs.hashtag_totals_job(spark, landing, work),
        "leaderboard": lambda landing, work: jobs.leaderboard_job(spark, landing, ["#a"], work),
        "relay": lambda landing, work: jobs.relay_extract_job(spark, landing, work)[0],
        "tagged": lambda landing, work: jobs.tagged_job(spark, landing, ["#a"], work),
    }
    for run in runs.values():
        work = tempfile.mkdtemp(prefix="stream-empty-")
        landing = os.path.join(work, "landing")
        os.makedirs(landing)
        assert run(landing, work).count() == 0
    work = tempfile.mkdtemp(prefix="stream-empty-")
    os.makedirs(os.path.join(work, "landing"))
    assert [tuple(r) for r in jobs.term_counters_job(spark, os.path.join(work, "landing"), terms, work).collect()] == [(1, "#a", 0)]


def test_monitor_over_raw_text_lines(spark):
    # Relay lines made up for the test, landed as plain text files in two drops.
    work = tempfile.mkdtemp(prefix="stream-lines-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    drops = [
        ['{"text":"#NBA  #NBA go #nba"}', '{"limit":3}', "{bad", ""],
        ['{"text":"a#b #NBA, #Rockets"}', '{"text":"#NBA\\n#WeTheNorth"}'],
    ]
    terms = ["#NBA", "#WeTheNorth", "#PureMagic", "#Rockets⁠", *(f"#other{i}" for i in range(200))]
    result = None
    for i, lines in enumerate(drops):
        with open(os.path.join(landing, f"lines-{i}.txt"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        result = jobs.line_monitor_job(spark, landing, terms, work)
    assert sorted(tuple(r) for r in result.collect()) == [("#NBA", 3), ("#WeTheNorth", 1)]


def test_tagging_emits_each_message_once(spark):
    from tessera.streaming import tagging
    from tessera.streaming.io import file_stream

    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    land(spark, landing, rows(0, 9))
    land(spark, landing, rows(9, 9))
    terms_list = [*(f"#other{i}" for i in range(200)), "#data", "#Rocket", "#NBA", "#lol"]  # long enough to be indexed
    sink = os.path.join(work, "out")
    tagging.start_tagged(file_stream(spark, landing, TWEETS), terms_list, sink, os.path.join(work, "ck"))
    emitted = spark.read.parquet(sink)
    everything = spark.createDataFrame(rows(0, 18), TWEETS)
    firsts = plans.first_delivery(plans.tag_first_match(everything, terms_list), "hashtag")
    assert emitted.count() == emitted.select("tweet_id").distinct().count() == firsts.where(F.col("hashtag").isNotNull()).count()
