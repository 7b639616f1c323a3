import datetime as dt

from helpers import act, actions_df, users_df

from sessionlens.operators.sessions import join_session_user, session_rollup, sessions_by_hour

# Made-up actions covering substring keywords and ids, empty keywords, text
# order that differs from time order, zero duration, midnight and an unknown user.
EDGE_ACTIONS = [
    act("s1", 1, "2018-10-13 7:00:00", keyword="hotpot deluxe"),
    act("s1", 1, "2018-10-13 7:00:01", keyword="hotpot"),
    act("s1", 1, "2018-10-13 7:00:02", category=12),
    act("s1", 1, "2018-10-13 7:00:03", category=1),
    act("s2", 2, "2018-10-13 9:59:45", keyword=""),
    act("s2", 2, "2018-10-13 10:00:15", category=0),
    act("s3", 3, "2018-10-13 12:00:00"),
    act("s4", 4, "2018-10-13 23:59:50", keyword="cake"),
    act("s4", 4, "2018-10-14 0:30:00", category=12),
    act("s5", 9, "2018-10-13 8:00:00", keyword="cake"),
]

EDGE_USERS = [(1, 10, "teacher", "city1", "male"), (2, 50, "doctor", "city2", "female"),
              (3, 51, None, "city1", "female"), (4, None, "teacher", "city3", "male")]


def _by_session(df):
    return {r["session_id"]: r for r in df.collect()}


def test_rollup_edge_fixture(spark):
    s = _by_session(session_rollup(actions_df(spark, EDGE_ACTIONS)))
    assert {k: (r["visit_length"], r["step_length"]) for k, r in s.items()} == {
        "s1": (3, 4), "s2": (30, 2), "s3": (0, 1), "s4": (1810, 2), "s5": (0, 1)}
    assert s["s1"]["search_keywords"] == ["hotpot", "hotpot deluxe"]
    assert s["s1"]["click_category_ids"] == [1, 12]
    assert s["s2"]["search_keywords"] == []
    assert s["s2"]["click_category_ids"] == [0]
    assert s["s2"]["start_time"] == dt.datetime(2018, 10, 13, 9, 59, 45)
    assert s["s4"]["end_time"] == dt.datetime(2018, 10, 14, 0, 30, 0)


def test_join_drops_unknown_user_and_multiplies_duplicates(spark):
    users = users_df(spark, EDGE_USERS + [(2, 50, "doctor", "city2", "female")])
    joined = join_session_user(session_rollup(actions_df(spark, EDGE_ACTIONS)), users)
    counts = {}
    for r in joined.collect():
        counts[r["session_id"]] = counts.get(r["session_id"], 0) + 1
    assert counts == {"s1": 1, "s2": 2, "s3": 1, "s4": 1}


def test_owner_rules(spark):
    rows = [
        act("a", 7, "2026-03-01 10:00:05"), act("a", 5, "2026-03-01 10:00:00"), act("a", 3, "2026-03-01 10:00:09"),
        act("b", 8, "2026-03-01 10:00:00"), act("b", 6, "2026-03-01 10:00:00"),
        act("c", 9, "garbage"), act("c", 4, None),
        act("d", 2, "garbage"), act("d", 11, "2026-03-01 1:00:00"),
        act(None, 1, "2026-03-01 10:00:00"), act("e", None, "2026-03-01 10:00:00"),
    ]
    s = _by_session(session_rollup(actions_df(spark, rows)))
    assert {k: r["user_id"] for k, r in s.items()} == {"a": 5, "b": 6, "c": 4, "d": 11}
    assert s["c"]["visit_length"] is None and s["c"]["start_time"] is None and s["c"]["step_length"] == 2
    assert s["d"]["visit_length"] == 0 and s["d"]["step_length"] == 2


def test_keywords_exact_and_sorted_by_code_point(spark):
    rows = [act("k", 1, "2026-03-01 1:00:00", keyword=k)
            for k in ["tea", "Tea", " tea", "茶", "thé", "thé", "tea", None, ""]]
    s = _by_session(session_rollup(actions_df(spark, rows)))
    assert s["k"]["search_keywords"] == sorted({" tea", "Tea", "tea", "茶", "thé", "thé"})
    assert s["k"]["step_length"] == 9


def test_repeated_rows_count_as_steps(spark):
    row = act("r", 1, "2026-03-01 1:00:00", keyword="x")
    s = _by_session(session_rollup(actions_df(spark, [row, row, row])))
    assert s["r"]["step_length"] == 3


def test_result_does_not_depend_on_partitioning(spark):
    df = actions_df(spark, EDGE_ACTIONS)
    a = sorted(session_rollup(df).collect())
    b = sorted(session_rollup(df.repartition(7)).collect())
    assert a == b


def test_sessions_by_hour_pads_hours(spark):
    out = {r["date_hour"]: r["session_count"] for r in sessions_by_hour(session_rollup(actions_df(spark, EDGE_ACTIONS))).collect()}
    assert out == {"2018-10-13_07": 1, "2018-10-13_09": 1, "2018-10-13_12": 1, "2018-10-13_23": 1,
                   "2018-10-13_08": 1}
