"""Busy minutes, open sessions and page paths against brute force on small made-up logs."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from helpers import act, actions_df

from sessionlens.operators import traffic

START = dt.datetime(2026, 3, 1, 22, 58)


def made_up_log(seed, minutes, pages=4):
    """Rows around hour edges and midnight, some of them repeated, without a user or with an unusable time."""
    rng = random.Random(seed)
    rows = []
    for _ in range(500):
        t = START + dt.timedelta(seconds=rng.randint(0, 60 * minutes))
        text = rng.choice([f"{t:%Y-%m-%d} {t.hour}:{t:%M:%S}"] * 8 + ["1970-01-01 0:00:00", "24:00", None])
        rows.append(act(rng.choice(["a", "b", "c", "d", None]), rng.choice([1, 2, 3, None]), text, date="2026-03-01",
                        page_id=rng.choice([*range(pages), None])))
    return rows + rng.choices(rows, k=100)


def times(rows):
    for r in rows:
        if r["action_time"] and r["action_time"] != "24:00":
            yield r, dt.datetime.strptime(r["action_time"], "%Y-%m-%d %H:%M:%S")


@pytest.mark.parametrize("seconds, minutes", [(60, 5), (60, 200), (1, 5), (3600, 200)])
def test_busiest_stretch_of_each_user(spark, seconds, minutes):
    rows = made_up_log(seconds, minutes)
    by_user = defaultdict(list)
    for r, t in times([dict(x) for x in {tuple(r.items()) for r in rows}]):
        if r["user_id"] and t.year > 1970:
            by_user[r["user_id"]].append(t)
    expected = {}
    for user, ts in by_user.items():
        within = {t: sum(t <= u < t + dt.timedelta(seconds=seconds) for u in ts) for t in ts}
        best = max(within.values())
        expected[user] = (len(ts), best, min(t for t, n in within.items() if n == best))
    assert {r[0]: tuple(r)[1:] for r in traffic.peak_action_rates(actions_df(spark, rows), seconds).collect()} == expected


def test_most_sessions_open_at_once(spark):
    rng = random.Random(7)
    spans, rows = [], []
    for i in range(150):
        first = START + dt.timedelta(seconds=rng.randint(0, 5 * 3600))
        last = first + dt.timedelta(seconds=rng.choice([0, 1, 30, 900, 9000]))
        spans.append((first, last))
        rows += [act(f"s{i}", 1, str(t)) for t in (last, first, first)]
    rows += [act("s1", 1, "1970-01-01 0:00:00"), act("never", 1, None), act(None, 1, str(START)), act("x", None, str(START))]
    expected = {}
    for hour in {first.replace(minute=0, second=0) for first, _ in spans}:
        moments = [hour, *(f for f, _ in spans if f.replace(minute=0, second=0) == hour)]
        n, t = min((-sum(f <= t <= e for f, e in spans), t) for t in moments)
        expected[f"{hour:%Y-%m-%d_%H}"] = (-n, t)
    assert {r[0]: tuple(r)[1:] for r in traffic.concurrent_sessions(actions_df(spark, rows)).collect()} == expected


@pytest.mark.parametrize("minutes, pages", [(5, 4), (900, 2), (6000, 3)])
def test_paths_continue_over_hours_and_repeated_pages(spark, minutes, pages):
    rows, sessions = made_up_log(minutes, minutes, pages), defaultdict(set)
    for r, t in times(rows):
        if r["session_id"] and r["user_id"] and r["page_id"] is not None:
            sessions[r["session_id"]].add((t, r["page_id"]))
    counts = Counter()
    for moments in sessions.values():
        seen = [p for _, p in sorted(moments)]
        visits = [p for i, p in enumerate(seen) if i == 0 or p != seen[i - 1]]
        counts.update({tuple(visits[i:i + n]) for n in (2, 3, 4) for i in range(len(visits) - n + 1)})
    expected = []
    for n in (2, 3, 4):
        ranked = sorted((-c, p) for p, c in counts.items() if len(p) == n)[:6]
        expected += [(n, i + 1, list(p), -c) for i, (c, p) in enumerate(ranked)]
    assert sorted(tuple(r) for r in traffic.common_page_paths(actions_df(spark, rows), k=6).collect()) == expected


def test_empty_log(spark):
    for report in (traffic.peak_action_rates, traffic.concurrent_sessions, traffic.common_page_paths):
        assert report(actions_df(spark, [])).collect() == []


def test_wide_rows_are_not_shuffled_to_find_copies(spark):
    rates = traffic.peak_action_rates(actions_df(spark, [act("a", 1, "2026-03-01 1:00:00", keyword="tent")]))
    plan = rates._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert exchanges and not any("search_keyword" in line for line in exchanges)


def test_ids_in_different_columns_are_different_actions(spark):
    rows = [act("a", 1, "2026-03-01 1:00:00", **{c: "1"}) for c in ("order_category_ids", "order_product_ids", "pay_category_ids")]
    assert [r.action_count for r in traffic.peak_action_rates(actions_df(spark, rows + rows)).collect()] == [3]


def test_only_sessions_of_several_hours_are_compared(spark):
    rows = [act(s, 1, f"2026-03-01 {hour}:00:0{second}", page_id=page) for s, hour, second, page in (
        ("a", 1, 0, 7), ("a", 1, 1, 8), ("b", 1, 0, 7), ("b", 1, 1, 8), ("b", 2, 0, 7), ("b", 2, 1, 8), ("c", 1, 0, 7), ("c", 2, 0, 7))]
    actions = actions_df(spark, rows)
    assert {(r.session_id, r.alone) for r in traffic.session_visits(actions).collect()} == {("a", True), ("b", False), ("c", True)}
    counts = {tuple(r.pages): r.session_count for r in traffic.common_page_paths(actions).collect()}
    assert counts == {(7, 8): 2, (8, 7): 1, (7, 8, 7): 1, (8, 7, 8): 1, (7, 8, 7, 8): 1}
