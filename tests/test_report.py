import json

import pytest
from helpers import tasks_df, users_df, actions_df
from test_sessions import EDGE_ACTIONS, EDGE_USERS

from sessionlens.functions.buckets import count_columns
from sessionlens.plans import all_tasks, report

BASE = {"startDate": ["2018-10-13"], "endDate": ["2018-10-14"]}

# Parameters, the sessions they keep, and the non-zero bucket counts.
CASES = [
    ({}, 4, {"visit_length_1s_3s": 1, "visit_length_10s_30s": 1, "visit_length_30m": 1,
             "step_length_1_3": 3, "step_length_4_6": 1}),
    ({"endDate": ["2018-10-13"]}, 4, {"visit_length_1s_3s": 1, "visit_length_10s_30s": 1,
                                      "step_length_1_3": 3, "step_length_4_6": 1}),
    ({"startAge": ["10"], "endAge": ["50"]}, 2, {"visit_length_1s_3s": 1, "visit_length_10s_30s": 1,
                                                 "step_length_1_3": 1, "step_length_4_6": 1}),
    ({"startAge": ["40"]}, 4, {"visit_length_1s_3s": 1, "visit_length_10s_30s": 1, "visit_length_30m": 1,
                               "step_length_1_3": 3, "step_length_4_6": 1}),
    ({"keywords": ["hotpot"]}, 1, {"visit_length_1s_3s": 1, "step_length_4_6": 1}),
    ({"categoryIds": ["1,0"]}, 2, {"visit_length_1s_3s": 1, "visit_length_10s_30s": 1,
                                   "step_length_1_3": 1, "step_length_4_6": 1}),
    ({"cities": ["city2", "city1"]}, 1, {"visit_length_10s_30s": 1, "step_length_1_3": 1}),
    ({"professionals": ["teacher,doctor"], "sex": ["male"]}, 2, {"visit_length_1s_3s": 1, "visit_length_30m": 1,
                                                                 "step_length_1_3": 1, "step_length_4_6": 1}),
    ({"cities": ["nowhere"]}, 0, {}),
]


@pytest.fixture(scope="module")
def edge(spark):
    tasks = tasks_df(spark, [(i + 1, json.dumps({**BASE, **p})) for i, (p, _, _) in enumerate(CASES)])
    return actions_df(spark, EDGE_ACTIONS), users_df(spark, EDGE_USERS), tasks


@pytest.mark.parametrize("i", range(len(CASES)))
def test_single_task_counters(edge, i):
    actions, users, tasks = edge
    _, sessions, buckets = CASES[i]
    row = report.task_counters(actions, users, tasks, i + 1).first().asDict()
    assert row["session_count"] == sessions
    assert {c: row[c] for c in count_columns() if row[c]} == buckets


def test_empty_task_has_null_ratios(edge):
    actions, users, tasks = edge
    row = report.session_report(actions, users, tasks, len(CASES)).first().asDict()
    assert row["session_count"] == 0
    assert all(row[c] is None for c in row if c.endswith("_ratio"))


def test_all_tasks_equals_single_task(edge):
    actions, users, tasks = edge
    together = {r["task_id"]: r.asDict() for r in all_tasks.session_report_all_tasks(actions, users, tasks).collect()}
    for i in range(len(CASES)):
        alone = report.session_report(actions, users, tasks, i + 1).first().asDict()
        assert together[i + 1] == alone


def test_thousands_of_tasks_take_the_same_plan(spark, edge):
    actions, users, _ = edge
    ranges = [BASE, {**BASE, "endDate": ["9999-12-31"]}, {**BASE, "startDate": ["0001-01-01"]}]
    n = len(CASES)
    many = tasks_df(spark, [(i, json.dumps({**ranges[i // n % 3], **CASES[i % n][0]})) for i in range(4000)])
    got = {r["task_id"]: r["session_count"] for r in all_tasks.session_report_all_tasks(actions, users, many).collect()}
    assert len(got) == 4000
    assert all(got[i] == CASES[i % n][1] for i in range(4000) if i // n % 3 == 0)
    for i in (n, 2 * n):  # the open ranges, without other filters
        assert got[i] == report.session_count(actions, users, many, i).first()["session_count"]


def test_membership_rows_match_counts(edge):
    actions, users, tasks = edge
    rows = all_tasks.task_session_membership(actions, users, tasks).collect()
    counts = {r["task_id"]: r["session_count"] for r in all_tasks.session_report_all_tasks(actions, users, tasks).collect()}
    per_task = {}
    for r in rows:
        per_task[r["task_id"]] = per_task.get(r["task_id"], 0) + 1
    assert {k: v for k, v in counts.items() if v} == per_task


def test_bucket_counts_long_form(edge):
    actions, users, tasks = edge
    rows = all_tasks.bucket_counts_all_tasks(actions, users, tasks).collect()
    assert len(rows) == 15 * len(CASES)
    steps = {}
    for r in rows:
        if r["dimension"] == "step_length":
            steps[r["task_id"]] = steps.get(r["task_id"], 0) + r["session_count"]
    assert steps == {i + 1: CASES[i][1] for i in range(len(CASES))}


def test_report_laws_on_tables(spark, tables_001):
    from sessionlens.plans import jobs
    from sessionlens.sources.tables import Tables
    t = Tables(spark, tables_001)
    together = {r["task_id"]: r.asDict() for r in jobs.session_report_all_tasks(spark, tables_001).collect()}
    valid = [r["task_id"] for r in jobs.decode_task_params(spark, tables_001).collect() if r["valid"]]
    assert sorted(together) == sorted(valid)
    for task_id in valid[:6]:
        assert report.session_report(t.actions, t.users, t.tasks, task_id).first().asDict() == together[task_id]
    for row in jobs.bucket_counts_all_tasks(spark, tables_001).groupBy("task_id", "dimension").sum("session_count").collect():
        if row["dimension"] == "step_length":
            assert row["sum(session_count)"] == together[row["task_id"]]["session_count"]


def test_narrow_profile_join_matches(spark, tables_001):
    from sessionlens.sources.tables import Tables
    t = Tables(spark, tables_001)
    wide = all_tasks.AllTasksPlan(t.actions, t.users, t.tasks).selected_rows()
    narrow = all_tasks.AllTasksPlan(t.actions, t.users, t.tasks, narrow_profile_join=True).selected_rows()
    assert sorted(map(str, wide.collect())) == sorted(map(str, narrow.collect()))


def test_adding_a_filter_never_raises_the_count(spark, edge):
    import itertools
    actions, users, _ = edge
    filters = [{"startAge": ["10"], "endAge": ["50"]}, {"keywords": ["hotpot,cake"]}, {"categoryIds": ["12"]},
               {"cities": ["city1"]}, {"sex": ["male"]}, {"professionals": ["teacher"]}]
    combos = [c for r in range(len(filters) + 1) for c in itertools.combinations(range(len(filters)), r)]
    params = []
    for i, combo in enumerate(combos):
        p = dict(BASE)
        for j in combo:
            p.update(filters[j])
        params.append((i + 1, json.dumps(p)))
    tasks = tasks_df(spark, params)
    counts = {r["task_id"]: r["session_count"] for r in all_tasks.session_report_all_tasks(actions, users, tasks).collect()}
    for i, combo in enumerate(combos):
        for j, other in enumerate(combos):
            if set(combo) < set(other):
                assert counts[j + 1] <= counts[i + 1], (combo, other)


def test_unused_sets_are_not_collected(spark, edge):
    actions, users, _ = edge
    plain = [(i + 1, json.dumps({**BASE, **p})) for i, (p, _, _) in enumerate(CASES)
             if "keywords" not in p and "categoryIds" not in p]
    tasks = tasks_df(spark, plain)
    together = all_tasks.session_report_all_tasks(actions, users, tasks)
    plan = together._sc._jvm.PythonSQLUtils.explainString(together._jdf.queryExecution(), "formatted")
    assert "collect_set" not in plan
    got = {r["task_id"]: r.asDict() for r in together.collect()}
    for task_id, _ in plain:
        assert got[task_id] == report.session_report(actions, users, tasks, task_id).first().asDict()


def test_report_by_day_sums_to_task_count(spark, tables_001):
    from sessionlens.plans import jobs
    totals = {r["task_id"]: r["session_count"] for r in jobs.session_report_all_tasks(spark, tables_001).collect()}
    by_day = {}
    for r in jobs.session_report_by_day(spark, tables_001).collect():
        by_day[r["task_id"]] = by_day.get(r["task_id"], 0) + r["session_count"]
    assert by_day == {k: v for k, v in totals.items() if v}
