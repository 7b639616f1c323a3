"""Data-quality reports on made-up action and profile rows."""

from helpers import act, actions_df, users_df

from sessionlens.operators.quality import (
    approx_distinct_sessions_by_date, duplicate_user_profiles, late_action_rows, multi_user_sessions,
    repeated_action_rows,
)


def test_multi_user_sessions(spark):
    rows = [act("m", 9, "2026-03-01 1:00:01"), act("m", 4, "2026-03-01 1:00:00"), act("m", 4, "2026-03-01 1:00:00"),
            act("one", 1, "2026-03-01 1:00:00"), act("m", None, "2026-03-01 1:00:00")]
    out = multi_user_sessions(actions_df(spark, rows)).collect()
    assert [(r["session_id"], r["user_ids"], r["owner_user_id"], r["step_length"]) for r in out] == [
        ("m", [4, 9], 4, 3)]


def test_duplicate_user_profiles(spark):
    users = users_df(spark, [(1, 20, "a", "x", "m"), (1, 20, "a", "x", "m"), (2, 30, None, "y", "f"),
                             (2, 31, None, "z", "f"), (3, 1, "b", "c", "d"), (4, None, None, None, None),
                             (4, None, None, None, None)])
    out = {r["user_id"]: (r["row_count"], r["version_count"]) for r in duplicate_user_profiles(users).collect()}
    assert out == {1: (2, 1), 2: (2, 2), 4: (2, 1)}


def test_repeated_action_rows_null_date_group(spark):
    a = act("s", 1, "2026-03-01 1:00:00")
    rows = [a, a, act("s", 1, "2026-03-01 1:00:01"), act("t", 2, "x", date=None), act("t", 2, "x", date=None)]
    rows[-1]["date"] = None
    rows[-2]["date"] = None
    out = {r["date"]: (r["row_count"], r["distinct_row_count"]) for r in repeated_action_rows(actions_df(spark, rows)).collect()}
    assert out == {"2026-03-01": (3, 2), None: (2, 1)}


def test_late_action_rows(spark):
    rows = [act("s", 1, "2026-03-01 23:00:00", date="2026-03-03"), act("s", 1, "2026-03-02 1:00:00", date="2026-03-03"),
            act("s", 1, "2026-03-03 1:00:00", date="2026-03-03"), act("s", 1, "bad", date="2026-03-03"),
            act("s", 1, "2026-03-01 1:00:00", date="2026-3-3")]
    out = [(str(r["date"]), r["late_rows"], r["max_delay_days"]) for r in late_action_rows(actions_df(spark, rows)).collect()]
    assert out == [("2026-03-03", 2, 2)]


def test_approx_distinct_within_five_percent(spark, tables_01):
    import os
    import duckdb
    from sessionlens.sources.tables import scan_actions
    path = os.path.join(tables_01, "visit_actions.parquet")
    est = {r["date"]: r["approx_sessions"] for r in approx_distinct_sessions_by_date(scan_actions(spark, path)).collect()}
    exact = dict(duckdb.sql(f"SELECT date, count(DISTINCT session_id) FROM read_parquet('{path}') "
                            "WHERE date IS NOT NULL GROUP BY date").fetchall())
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert (n == 0 and est[d] == 0) or abs(est[d] - n) <= 0.05 * n, (d, n, est[d])
