"""Hourly trends, daily boards and quarantine counts over messages that arrive bit by bit.

The messages and relay lines are made up for the tests.
"""

import os
import tempfile
from datetime import date, datetime, timedelta

import pytest

from tessera.sources.schemas import RELAY_LINES, TWEETS
from tessera.streaming import hashtags, jobs
from tessera.streaming.io import stop_when_drained

BASE = datetime(2026, 10, 1, 10)


@pytest.fixture
def place():
    work = tempfile.mkdtemp(prefix="boards-")
    return os.path.join(work, "landing"), work


def land(spark, landing, messages):
    """``(hours written after BASE, hours received after BASE, text)`` as one arriving file."""
    rows = [
        (i, BASE + timedelta(hours=written), BASE + timedelta(hours=received), 7, "u", "en", text, None, "app")
        for i, (written, received, text) in enumerate(messages)
    ]
    spark.createDataFrame(rows, TWEETS).coalesce(1).write.mode("append").parquet(landing)


def test_late_messages_correct_their_hour(spark, place):
    landing, work = place
    land(spark, landing, [(0, 0, "#b #b #a"), (0.9, 1, "#a#"), (1, 1, None), (1.5, 2, "#late")])
    first = {tuple(r) for r in jobs.trending_job(spark, landing, work, k=2).collect()}
    next_hour = BASE + timedelta(hours=1)
    assert first == {(BASE, 1, "#b", 2), (BASE, 2, "#a", 1), (next_hour, 1, "#late", 1)}
    land(spark, landing, [(0.5, 30, "#a# #a#"), (0.5, 30, "no tag")])
    corrected = {tuple(r) for r in jobs.trending_job(spark, landing, work, k=2).collect()}
    assert corrected == {(BASE, 1, "#a#", 3), (BASE, 2, "#b", 2), (next_hour, 1, "#late", 1)}


def test_no_messages_give_no_boards(spark, place):
    landing, work = place
    land(spark, landing, [])
    assert jobs.trending_job(spark, landing, work).count() == 0
    stop_when_drained(jobs.start_history(spark, landing, ["#a"], work))
    assert jobs.history(spark, work).count() == 0


def test_monitor_runs_on_while_days_arrive(spark, place):
    landing, work = place
    shown = []
    keep = lambda boards: shown.append({r.day for r in boards.collect()})
    land(spark, landing, [(0, 0, "#a #a #b #other"), (0, 1, "#b,")])
    monitor = jobs.start_history(spark, landing, ["#a", "#b"], work, on_publish=keep)
    monitor.processAllAvailable()
    land(spark, landing, [(0, 24, "nothing"), (0, 72, "#b #b")])
    stop_when_drained(monitor)
    assert not monitor.isActive
    # Day two brought no hashtag and repeats the board; day three brought nothing at all.
    first, second, fourth = (date(2026, 10, d) for d in (1, 2, 4))
    boards = [(first, 1, "#a", 2), (first, 2, "#b", 1), (second, 1, "#a", 2), (second, 2, "#b", 1)]
    boards += [(fourth, 1, "#b", 3), (fourth, 2, "#a", 2)]
    assert sorted(tuple(r) for r in jobs.history(spark, work).collect()) == boards
    assert shown == [{first}, {first, second, fourth}]
    land(spark, landing, [(0, 73, "#a #a")])
    stop_when_drained(jobs.start_history(spark, landing, ["#a", "#b"], work))
    resumed = sorted(tuple(r) for r in jobs.history(spark, work).collect())
    assert resumed == boards[:4] + [(fourth, 1, "#a", 4), (fourth, 2, "#b", 3)]


def test_boards_print(spark, capsys):
    daily = spark.createDataFrame([(date(2026, 10, 1), "#a", 2)], "day date, hashtag string, n long")
    hashtags.print_board(hashtags.daily_boards(daily, 10))
    assert "#a" in capsys.readouterr().out


def test_skipped_lines_are_kept_once_and_counted(spark, place):
    landing, work = place
    drops = [["{}", " ", "{bad", '{"text":"fine"}'], ["7", "{}", '{"text":""}', '{"text":null}']]
    for n, lines in enumerate(drops):
        rows = [(10 * n + i, BASE, line) for i, line in enumerate(lines)]
        frame = spark.createDataFrame(rows, "line_no long, received_at timestamp, line string").select(RELAY_LINES.names)
        frame.coalesce(1).write.mode("append").parquet(landing)
        counts = {r.reason: r.skipped for r in jobs.quarantine_job(spark, landing, work).collect()}
    assert counts == {"no_text": 3, "empty": 1, "malformed": 1, "not_object": 1}
    kept = spark.read.parquet(os.path.join(work, "quarantine", "out", "lines")).collect()
    assert sorted((r.line_no, r.line, r.reason) for r in kept) == [
        (0, "{}", "no_text"), (1, " ", "empty"), (2, "{bad", "malformed"), (10, "7", "not_object"), (11, "{}", "no_text"), (13, '{"text":null}', "no_text")
    ]
    # After a crash that lost the record of the last batch, it is run again and replaces its results.
    for record in ["1", ".1.crc"]:
        os.remove(os.path.join(work, "quarantine", "checkpoint", "commits", record))
    again = {r.reason: r.skipped for r in jobs.quarantine_job(spark, landing, work).collect()}
    assert again == counts
