"""Retention and the session sample on small made-up logs."""

import hashlib
from collections import defaultdict

import pytest
from helpers import act, actions_df

from sessionlens.operators import audience


def test_users_belong_to_their_first_day(spark):
    days = {1: ["2026-02-28", "2026-03-01", "2026-02-28"], 2: ["2026-02-28"], 3: ["2026-03-01", "2026-03-31", "2026-3-2", None]}
    rows = [act(None, u, None, date=d) for u, ds in days.items() for d in ds] + [act("s", None, None, date="2026-02-01")]
    result = sorted((str(r.cohort_date), *tuple(r)[1:]) for r in audience.user_retention(actions_df(spark, rows)).collect())
    assert result == [("2026-02-28", 0, 2, 2, 1.0), ("2026-02-28", 1, 2, 1, 0.5), ("2026-03-01", 0, 1, 1, 1.0), ("2026-03-01", 30, 1, 1, 1.0)]


@pytest.mark.parametrize("one_in", [1, 7, 1000])
def test_the_smallest_digests_of_each_hour_are_drawn(spark, one_in):
    hours = {f"s{i}": 9 + (i % 50 == 0) for i in range(900)}
    rows = [act(s, 1, f"2026-03-01 {h}:00:00") for s, h in hours.items()]
    rows += [act(s, 1, "no time", date="x") for s in hours] + [act("never", 1, "no time")] + [act("s1", None, "2026-03-01 1:00:00")]
    by_hour = defaultdict(list)
    for s, h in hours.items():
        by_hour[f"2026-03-01_{h:02d}"].append((hashlib.sha256(s.encode()).hexdigest(), s))
    expected = {(s, h) for h, found in by_hour.items() for _, s in sorted(found)[:-(-len(found) // one_in)]}
    log = actions_df(spark, rows)
    assert {tuple(r) for r in audience.sampled_sessions(log, one_in).collect()} == expected
    sample = audience.session_sample(log, one_in).collect()
    assert len(sample) == 2 * len(expected) and {(r.session_id, r.date_hour) for r in sample} == expected


def test_empty_log(spark):
    assert audience.user_retention(actions_df(spark, [])).collect() == []
    assert audience.session_sample(actions_df(spark, [])).collect() == []
