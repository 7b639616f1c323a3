"""Writing jobs; the action, profile and task rows are made up for the tests."""

import os

import pytest
from helpers import act, actions_df, tasks_df, users_df
from pyspark.sql import functions as F

from sessionlens.operators import sessions
from sessionlens.plans import all_tasks, outputs


def test_session_table_rebuild_replaces(spark, scratch):
    path = os.path.join(scratch, "sessions")
    a = actions_df(spark, [act("s1", 1, "2026-03-01 1:00:00"), act("s2", 2, "2026-03-02 1:00:00"),
                           act("s3", 2, "garbage")])
    users = users_df(spark, [(1, 20, "a", "b", "c"), (2, 30, "d", "e", "f")])
    outputs.write_session_table(sessions.session_table_build(a, users), path)
    outputs.write_session_table(sessions.session_table_build(a, users), path)
    got = outputs.read_session_table(spark, path)
    assert sorted(r["session_id"] for r in got.collect()) == ["s1", "s2", "s3"]
    assert {"start_date=2026-03-01", "start_date=2026-03-02", "start_date=__HIVE_DEFAULT_PARTITION__"} <= set(os.listdir(path))


def test_ingest_reload_replaces_date(spark, scratch):
    raw1 = os.path.join(scratch, "raw1")
    raw2 = os.path.join(scratch, "raw2")
    table, quarantine = os.path.join(scratch, "actions"), os.path.join(scratch, "quarantine")
    actions_df(spark, [act("s1", 1, "2026-03-01 1:00:00"), act("s1", 1, "2026-03-02 1:00:00"),
                       act("s1", 1, "bad", date="2026-03-01"), act("s9", None, "2026-03-01 1:00:00")]).write.parquet(raw1)
    actions_df(spark, [act("s7", 7, "2026-03-01 2:00:00")]).write.parquet(raw2)
    outputs.ingest_action_files(spark, raw1, table, quarantine, "load1")
    outputs.ingest_action_files(spark, raw2, table, quarantine, "load2")
    rows = outputs.read_action_table(spark, table).collect()
    assert sorted((str(r["date"]), r["session_id"]) for r in rows) == [("2026-03-01", "s7"), ("2026-03-02", "s1")]
    q = spark.read.parquet(quarantine).collect()
    assert sorted(r["reason"] for r in q) == ["bad_action_time", "missing_user_id"]


def test_all_tasks_results_keyed_and_resumable(spark, scratch):
    a = actions_df(spark, [act("s1", 1, "2026-03-01 1:00:00"), act("s1", 1, "2026-03-01 1:00:05"),
                           act("s2", 2, "2026-03-02 1:00:00")])
    users = users_df(spark, [(1, 20, "a", "b", "c"), (2, 30, "d", "e", "f")])
    params = [(1, '{"startDate": ["2026-03-01"], "endDate": ["2026-03-01"]}'),
              (2, '{"startDate": ["2026-03-01"], "endDate": ["2026-03-02"]}'),
              (3, '{"startDate": ["2026-03-01"]}')]
    tasks = tasks_df(spark, params)
    out = os.path.join(scratch, "run")
    outputs.run_all_tasks(spark, a, users, tasks.where(F.col("task_id") == 1), out)
    outputs.run_all_tasks(spark, a, users, tasks, out, resume=True)
    outputs.run_all_tasks(spark, a, users, tasks, out)
    got = sorted(outputs.read_all_task_results(spark, out).collect())
    assert got == sorted(all_tasks.session_report_all_tasks(a, users, tasks).collect())
    assert [r["task_id"] for r in spark.read.parquet(os.path.join(out, "rejected")).collect()] == [3]


def test_a_stopped_run_keeps_its_finished_groups(spark, scratch, monkeypatch):
    a = actions_df(spark, [act("s1", 1, "2026-03-01 1:00:00", keyword="tea"), act("s1", 1, "2026-03-02 1:00:05"),
                           act("s2", 2, "2026-03-02 1:00:00", category=3)])
    users = users_df(spark, [(1, 20, "a", "b", "c"), (2, 30, "d", "e", "f")])
    extra = ["", ',"keywords":["tea"]', ',"categoryIds":["3"]']
    tasks = tasks_df(spark, [(i, f'{{"startDate":["2026-03-0{1 + i % 2}"],"endDate":["2026-03-02"]{extra[i % 3]}}}') for i in range(12)])
    write, commits = outputs.write_replacing_partitions, []

    def stopping_at(last):
        def commit(rows, path, columns):
            if len(commits) == last:
                raise KeyboardInterrupt
            commits.append({r["task_id"] for r in rows.select("task_id").collect()})
            write(rows, path, columns)
        return commit

    monkeypatch.setattr(outputs, "write_replacing_partitions", stopping_at(2))
    with pytest.raises(KeyboardInterrupt):
        outputs.run_all_tasks(spark, a, users, tasks, scratch, tasks_per_commit=3)
    finished = set().union(*commits)
    assert 0 < len(finished) < 12
    assert {r["task_id"] for r in outputs.read_all_task_results(spark, scratch).collect()} == finished
    commits.clear()
    monkeypatch.setattr(outputs, "write_replacing_partitions", stopping_at(None))
    outputs.run_all_tasks(spark, a, users, tasks, scratch, resume=True, tasks_per_commit=3)
    assert sorted(i for ids in commits for i in ids) == sorted(set(range(12)) - finished)
    got = sorted(outputs.read_all_task_results(spark, scratch).collect())
    assert got == sorted(all_tasks.session_report_all_tasks(a, users, tasks).collect())


def test_segment_export_and_report_append(spark, scratch, tables_001):
    from sessionlens.operators.tasks import TaskError
    from sessionlens.plans import jobs
    base = os.path.join(scratch, "segments")
    first = outputs.export_segment(spark, tables_001, 26, base)
    outputs.export_segment(spark, tables_001, 26, base)
    stored = spark.read.parquet(os.path.join(base, "task_id=26")).count()
    assert stored == first.count() == jobs.session_count(spark, tables_001, 26).first()["session_count"]
    stats = os.path.join(scratch, "stats")
    outputs.run_session_report(spark, tables_001, 26, stats)
    outputs.run_session_report(spark, tables_001, 26, stats)
    assert spark.read.parquet(stats).count() == 2
    for bad in (999999, 87, None):
        with pytest.raises(TaskError):
            outputs.run_session_report(spark, tables_001, bad, stats)


def test_patched_records_written(spark, scratch, tables_001):
    from sessionlens.operators.records import packed_records_patch
    from sessionlens.sources.tables import Tables
    t = Tables(spark, tables_001)
    path = os.path.join(scratch, "patched")
    outputs.write_patched_records(t.packed_sessions, t.record_patches, path)
    outputs.write_patched_records(t.packed_sessions, t.record_patches, path)
    assert sorted(spark.read.parquet(path).collect()) == sorted(packed_records_patch(t.packed_sessions, t.record_patches).collect())


def test_views_accept_parameterised_sql(spark, tables_001):
    from sessionlens.sources import views
    from sessionlens.sources.tables import Tables
    t = Tables(spark, tables_001)
    views.register_views(t.actions, t.users)
    n = views.query_views(spark, "SELECT count(*) AS n FROM user_visit_action WHERE date = :d", {"d": "2026-03-05"}).first()["n"]
    assert n == t.actions.where(F.col("date") == "2026-03-05").count()
    counts = {r["view_name"]: r["row_count"] for r in views.view_row_counts(spark).collect()}
    assert counts == {"user_visit_action": t.actions.count(), "user_info": t.users.count()}


def test_export_observes_counters_in_the_same_pass(spark, scratch, tables_001):
    from sessionlens.plans import jobs
    got = outputs.export_segment_and_count(spark, tables_001, 26, os.path.join(scratch, "seg"))
    expected = jobs.session_counters(spark, tables_001, 26).first().asDict()
    expected.pop("task_id")
    assert got == expected
    assert spark.read.parquet(os.path.join(scratch, "seg")).count() == expected["session_count"]


def test_reloading_a_date_with_only_unusable_rows_clears_it(spark, scratch):
    table, quarantine = os.path.join(scratch, "actions"), os.path.join(scratch, "quarantine")
    for name, rows in (("a", [act("s1", 1, "2026-03-01 1:00:00"), act("s1", 1, "2026-03-02 1:00:00")]),
                       ("b", [act("s1", None, "2026-03-01 1:00:00")])):
        actions_df(spark, rows).write.parquet(os.path.join(scratch, name))
        outputs.ingest_action_files(spark, os.path.join(scratch, name), table, quarantine, name)
    assert [str(r["date"]) for r in outputs.read_action_table(spark, table).collect()] == ["2026-03-02"]


def test_a_task_that_became_invalid_has_no_result(spark, scratch):
    a = actions_df(spark, [act("s1", 1, "2026-03-01 1:00:00")])
    users = users_df(spark, [(1, 20, "a", "b", "c")])
    good = '{"startDate": ["2026-03-01"], "endDate": ["2026-03-01"]}'
    for second in (good, "{}"):
        outputs.run_all_tasks(spark, a, users, tasks_df(spark, [(1, good), (2, second)]), scratch)
    assert [r["task_id"] for r in outputs.read_all_task_results(spark, scratch).collect()] == [1]


def test_exporting_an_empty_segment_replaces_the_earlier_one(spark, scratch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "segments")
    users_df(spark, [(1, 20, "a", "b", "c")]).write.parquet(f"{tables}/user_profiles.parquet")
    actions_df(spark, [act("s1", 1, "2026-03-01 1:00:00")]).write.parquet(f"{tables}/visit_actions.parquet")
    for day, left in (("2026-03-01", 1), ("2026-03-09", 0)):
        task = f'{{"startDate": ["{day}"], "endDate": ["{day}"]}}'
        tasks_df(spark, [(5, task)]).write.mode("overwrite").parquet(f"{tables}/analysis_tasks.parquet")
        spark.catalog.clearCache()
        outputs.export_segment(spark, tables, 5, out)
        assert spark.read.parquet(out).count() == left
