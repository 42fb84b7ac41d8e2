"""Relay-line parsing, tokens, hashtags and first-match tagging on hand-built messages.

All messages and relay lines here are made up for the tests.
"""

from pyspark.sql import functions as F

from tessera.functions import messages as m
from tessera.plans import messages as plans


def test_relay_lines_text_and_reasons(spark):
    lines = [
        (1, '{"text":"#NBA  #NBA go #nba"}'),
        (2, '{"limit":3}'),
        (3, "{bad"),
        (4, ""),
        (5, "   "),
        (6, "null"),
        (7, "[]"),
        (8, '{"text":null}'),
        (9, '{"text":5}'),
        (10, '{"full_text":"x"}'),
        (11, '{"text":"caf\\u00e9\\n\\tend"}'),
        (12, '{"text":""}'),
        (13, "HTTP/1.1 420"),
        (14, '{"text":"a"} xyz'),
        (15, '{"text":"a"}}'),
        (16, "1 2"),
        (17, '{"text":"a","d":{"k":1,"k":2}}'),
        (18, ' {"text":"b"} '),
        (19, '1],[2'),
        (20, '{"text":"a"},"w":{"text":"b"}'),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    texts = {r["line_no"]: r["text"] for r in plans.extract_messages(df).collect()}
    assert texts == {1: "#NBA  #NBA go #nba", 11: "café\n\tend", 12: "", 17: "a", 18: "b"}
    reasons = {r["line_no"]: r["reason"] for r in plans.quarantine_lines(df).collect()}
    assert reasons == {
        2: "no_text", 3: "malformed", 4: "empty", 5: "empty", 6: "not_object", 7: "not_object",
        8: "no_text", 9: "no_text", 10: "no_text", 13: "malformed",
        14: "malformed", 15: "malformed", 16: "malformed", 19: "malformed", 20: "malformed",
    }


def test_hashtag_counts_keep_exact_keys(spark):
    msgs = spark.createDataFrame(
        [("#NBA  #NBA go #nba",), ("a#b #NBA, #Rockets",), ("#NBA\n#WeTheNorth\ttab",), (None,)], "text string"
    )
    got = {r["hashtag"]: r["hashtag_count"] for r in plans.count_hashtags(msgs).collect()}
    assert got == {"#NBA": 3, "#nba": 1, "a#b": 1, "#NBA,": 1, "#Rockets": 1, "#WeTheNorth\ttab": 1}
    terms = spark.createDataFrame([(1, "#NBA"), (2, "#WeTheNorth"), (3, "#PureMagic"), (4, "#Rockets⁠")], "position int, term string")
    watched = {r["hashtag"]: r["hashtag_count"] for r in plans.count_watched(msgs, terms).collect()}
    assert watched == {"#NBA": 3}


def test_first_match_follows_list_order(spark):
    terms = ["#data", "#Rocket", "#NBA", "#lol"]
    msgs = spark.createDataFrame(
        [(1, "#NBA tonight #data"), (2, "#Rockets win"), (3, "#nba"), (4, "#database #data"), (5, "no tags"), (6, None)],
        "tweet_id long, text string",
    )
    tagged = {r["tweet_id"]: r["hashtag"] for r in plans.tag_first_match(msgs, terms).collect()}
    assert tagged == {1: "#data", 2: "#Rocket", 3: None, 4: "#data", 5: None, 6: None}
    counts = {r["term"]: r["count"] for r in plans.count_terms(plans.tag_first_match(msgs, terms)).collect()}
    assert counts == {"#data": 2, "#Rocket": 1}
    listed = spark.createDataFrame(list(enumerate(terms, 1)), "position int, term string")
    filled = sorted(tuple(r) for r in plans.zero_fill(plans.count_terms(plans.tag_first_match(msgs, terms)), listed).collect())
    assert filled == [(1, "#data", 2), (2, "#Rocket", 1), (3, "#NBA", 0), (4, "#lol", 0)]


def test_tracked_forms(spark):
    df = spark.createDataFrame([("Go #Hawks!",), ("HAWKS rule",), ("@hawks yes",), ("seahawks",)], "text string")
    got = [r[0] for r in df.select(m.mentions_any(F.col("text"), ["Hawks"])).collect()]
    assert got == [False, True, True, False]


def test_message_tokens_positions(spark, small_dir):
    toks = plans.message_tokens(spark, small_dir)
    assert toks.where(F.col("token") == "").count() == 0
    assert toks.where(F.col("token").rlike("[ \\n\\r]")).count() == 0
    per = toks.groupBy("tweet_id").agg(F.max("pos").alias("mx"), F.count(F.lit(1)).alias("n"))
    assert per.where(F.col("mx") != F.col("n")).count() == 0


def test_long_term_lists_are_planned_and_matched(spark):
    # Made-up terms; the last one matches.
    terms = [f"#tag{i}x" for i in range(20_000)] + ["#goal"]
    df = spark.createDataFrame([("a #goal", 1), ("#tag7x #goal", 2), (None, 3), ("goal", 4)], "text string, n int")
    tagged = df.select("n", m.first_contained(F.col("text"), terms).alias("hit"), m.mentions_any(F.col("text"), terms).alias("any"))
    assert sorted(tuple(r) for r in tagged.collect()) == [(1, "#goal", True), (2, "#tag7x", True), (3, None, False), (4, None, False)]
    assert df.select(m.first_contained(F.col("text"), []).alias("hit")).distinct().collect() == [(None,)]
    assert "from_json" not in tagged._jdf.queryExecution().optimizedPlan().toString()
