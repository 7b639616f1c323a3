"""Streaming jobs reach the batch results whatever the arrival order, and survive a restart."""

import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import act, actions_df, tasks_df, users_df

from sessionlens.operators.actions import split_actions
from sessionlens.operators.sessions import session_rollup
from sessionlens.plans.all_tasks import session_report_all_tasks
from sessionlens.sources.tables import Tables
from sessionlens.streaming import jobs as stream
from sessionlens.streaming.upserts import UpsertLog


def _norm(rows):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)


@pytest.fixture()
def arriving(spark, scratch, tables_001):
    """The sf0.001 action log cut into four files in shuffled order, and a folder the files arrive in."""
    t = Tables(spark, tables_001)
    parts = os.path.join(scratch, "parts")
    t.actions.withColumn("_part", F.abs(F.xxhash64("session_id", "action_time", "page_id")) % 4) \
        .repartition(4, "_part").drop("_part").write.parquet(parts)
    files = sorted(f for f in os.listdir(parts) if f.endswith(".parquet"))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)

    def deliver(n):
        for f in files[:n]:
            if not os.path.exists(os.path.join(inbox, f)):
                shutil.copy(os.path.join(parts, f), os.path.join(inbox, f))
    return t, inbox, deliver, len(files)


def test_ingest_stream_restart(spark, scratch, arriving):
    t, inbox, deliver, n = arriving
    src = stream.StreamSource(inbox, max_files_per_trigger=1)
    table, quarantine, ck = (os.path.join(scratch, x) for x in ("actions", "quarantine", "ck"))
    deliver(2)
    stream.ingest_stream(spark, src, table, quarantine, ck)
    deliver(n)
    stream.ingest_stream(spark, src, table, quarantine, ck)
    good, bad = split_actions(t.actions)
    assert _norm(stream.read_ingested(spark, table).collect()) == _norm(good.collect())
    assert _norm(stream.read_quarantine(spark, quarantine).collect()) == _norm(bad.collect())


def test_rollup_stream_restart(spark, scratch, arriving):
    t, inbox, deliver, n = arriving
    src = stream.StreamSource(inbox, max_files_per_trigger=1)
    log, ck = os.path.join(scratch, "sessions"), os.path.join(scratch, "ck")
    deliver(1)
    stream.session_rollup_stream(spark, src, log, ck)
    deliver(n)
    stream.session_rollup_stream(spark, src, log, ck)
    assert _norm(stream.current_sessions(spark, log).collect()) == _norm(session_rollup(t.actions).collect())


def test_report_stream_restart(spark, scratch, arriving):
    t, inbox, deliver, n = arriving
    src = stream.StreamSource(inbox, max_files_per_trigger=2)
    days, counters, report, ck = (os.path.join(scratch, x) for x in ("days", "counters", "report", "ck"))
    deliver(2)
    stream.session_report_stream(spark, src, t.users, t.tasks, days, counters, report, ck)
    deliver(n)
    stream.session_report_stream(spark, src, t.users, t.tasks, days, counters, report, ck)
    expected = session_report_all_tasks(t.actions, t.users, t.tasks)
    assert _norm(stream.read_report(spark, report).collect()) == _norm(expected.collect())


@pytest.fixture()
def tables_of_files(spark, scratch, tables_001):
    """The sf0.001 tables in a folder where the action log is itself a folder of three files."""
    t = Tables(spark, tables_001)
    for name, table in (("visit_actions", t.actions.repartition(3)), ("user_profiles", t.users), ("analysis_tasks", t.tasks)):
        table.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


def test_ingest_reads_a_log_of_several_files(spark, tables_of_files):
    expected = split_actions(Tables(spark, tables_of_files).actions)[0]
    assert _norm(stream.stream_actions_ingest(spark, tables_of_files).collect()) == _norm(expected.collect())


def test_report_reads_a_log_of_several_files(spark, tables_of_files):
    t = Tables(spark, tables_of_files)
    expected = session_report_all_tasks(t.actions, t.users, t.tasks)
    assert _norm(stream.stream_session_report(spark, tables_of_files).collect()) == _norm(expected.collect())


def test_rollup_reads_a_log_of_several_files(spark, tables_of_files):
    expected = session_rollup(Tables(spark, tables_of_files).actions)
    assert _norm(stream.stream_session_rollup(spark, tables_of_files).collect()) == _norm(expected.collect())


def test_large_ids_and_late_years_reach_the_report(spark, scratch):
    """Made-up rows: a category beyond the whole numbers of a float beside a null one, and the last second of the calendar."""
    large = 9007199254740993
    actions = actions_df(spark, [act("a", 1, "2026-03-01 1:00:00", category=large), act("a", 1, "2026-03-01 1:00:02"),
                                 act("b", 1, "9999-12-31 23:59:59", date="2026-03-01")])
    users = users_df(spark, [(1, 30, "cook", "Anmu", "male")])
    tasks = tasks_df(spark, [(1, f'{{"startDate":["2026-03-01"],"endDate":["2026-03-01"],"categoryIds":["{large}"]}}'),
                             (2, '{"startDate":["2026-03-01"],"endDate":["2026-03-01"]}')])
    inbox, *folders = (os.path.join(scratch, x) for x in ("inbox", "days", "counters", "report", "ck"))
    actions.write.parquet(inbox)
    stream.session_report_stream(spark, stream.StreamSource(inbox), users, tasks, *folders)
    report = stream.read_report(spark, folders[2]).collect()
    assert {r.task_id: r.session_count for r in report} == {1: 1, 2: 2}
    assert _norm(report) == _norm(session_report_all_tasks(actions, users, tasks).collect())


def test_reading_takes_few_batches_and_replays_change_nothing(spark, scratch):
    log = UpsertLog(spark, scratch, ["id"], compact_every=3)

    def add(batch):
        log.add(spark.createDataFrame([(batch, batch), (0, batch)], "id long, value long"), batch)

    for batch in range(8):
        add(batch)
        assert len(log._sources(None)[1]) < 3
    for batch in (7, 7):
        add(batch)
    assert sorted(tuple(r) for r in log.current().collect()) == [(0, 7), *((i, i) for i in range(1, 8))]
