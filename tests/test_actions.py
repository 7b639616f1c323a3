"""Selecting actions by instant and by day, on made-up rows with hand-written results."""

from helpers import act, actions_df

from sessionlens.functions.parsing import parse_date
from sessionlens.operators import actions as ops

TIMES = {"before": "2026-03-05 9:59:59", "at": "2026-03-05 10:00:00", "after": "2026-03-05 10:00:01", "bad": "2026-03-05 24:00:00"}


def _sessions(df):
    return sorted(r["session_id"] for r in df.collect())


def test_before_and_after_exclude_the_instant_and_unreadable_times(spark):
    rows = actions_df(spark, [act(name, 1, time, date="2026-03-05") for name, time in TIMES.items()])
    assert _sessions(ops.actions_before(rows, "2026-03-05 10:00:00")) == ["before"]
    assert _sessions(ops.actions_after(rows, "2026-03-05 10:00:00")) == ["after"]


def test_a_day_and_the_day_before_are_pushed_to_the_scan(spark, scratch):
    days = ["2026-02-28", "2026-03-01", "2026-03-02", "2026-03-01 ", "2026-3-1", None]
    path = f"{scratch}/actions"
    actions_df(spark, [act(f"s{i}", 1, "2026-03-01 1:00:00", date=day or "") for i, day in enumerate(days)]).write.parquet(path)
    chosen = ops.actions_today_yesterday(spark.read.parquet(path), "2026-03-01")
    assert _sessions(chosen) == ["s0", "s1"]
    assert "In(date, [2026-02-28,2026-03-01])" in chosen._jdf.queryExecution().toString()


def test_a_final_line_break_is_no_part_of_a_date(spark):
    rows = spark.createDataFrame([("2026-03-05",), ("2026-03-05\n",)], "d string")
    assert [r[0] is None for r in rows.select(parse_date("d")).collect()] == [False, True]
