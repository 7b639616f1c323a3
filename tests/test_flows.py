"""Page-flow conversion against a brute-force computation on made-up sessions."""

import datetime as dt
import json
import random
from collections import Counter

from helpers import actions_df, tasks_df

from sessionlens.operators.flows import page_flow_conversion


def _brute_force(rows, start, end, flow):
    by_session = {}
    visits = 0
    for r in rows:
        if r["date"] < start or r["date"] > end or r["session_id"] is None or r["user_id"] is None:
            continue
        if r["page_id"] == flow[0]:
            visits += 1
        if r["action_time"] is not None:
            by_session.setdefault(r["session_id"], []).append((r["_ts"], r["page_id"]))
    jumps = Counter()
    for seq in by_session.values():
        seq.sort()
        for (_, a), (_, b) in zip(seq, seq[1:]):
            jumps[(a, b)] += 1
    out, base = [], visits
    for i in range(len(flow) - 1):
        n = jumps[(flow[i], flow[i + 1])]
        rate = None if base == 0 else ((200 * n + base) // (2 * base)) / 100
        out.append((i + 1, flow[i], flow[i + 1], base, n, rate))
        base = n
    return out


def test_matches_brute_force_across_hours_and_dates(spark):
    # Made-up sessions: random pages, gaps that cross hour and day edges, late and unparsable rows.
    rng = random.Random(7)
    rows = []
    t0 = dt.datetime(2026, 3, 1, 22, 50, 0)
    for s in range(40):
        t = t0 + dt.timedelta(minutes=rng.randint(0, 120))
        for _ in range(rng.randint(1, 30)):
            t += dt.timedelta(seconds=rng.choice([1, 2, 30, 400, 900]))
            page = rng.choice([1, 2, 3, 4, 5])
            late = rng.random() < 0.1
            date = (t.date() + dt.timedelta(days=1 if late else 0)).isoformat()
            text = f"{t.year}-{t.month:02d}-{t.day:02d} {t.hour}:{t.minute:02d}:{t.second:02d}"
            if rng.random() < 0.05:
                text = "bad"
            rows.append({"session_id": f"s{s}", "user_id": s, "page_id": page, "date": date,
                         "action_time": text, "_ts": t})
    rows.append({"session_id": None, "user_id": 1, "page_id": 1, "date": "2026-03-02", "action_time": "x", "_ts": t0})
    rows.append({"session_id": "s1", "user_id": None, "page_id": 1, "date": "2026-03-02", "action_time": "x", "_ts": t0})
    flow = [1, 2, 3, 2]
    params = [(1, json.dumps({"startDate": ["2026-03-01"], "endDate": ["2026-03-02"], "targetPageFlow": ["1,2,3,2"]})),
              (2, json.dumps({"startDate": ["2026-03-02"], "endDate": ["2026-03-02"], "targetPageFlow": ["1,2,3,2"]})),
              (3, json.dumps({"startDate": ["2026-03-01"], "endDate": ["2026-03-31"]})),
              (4, json.dumps({"startDate": ["2026-03-01"], "endDate": ["2026-03-31"], "targetPageFlow": ["1,x"]}))]
    df = actions_df(spark, [{k: v for k, v in r.items() if k != "_ts"} for r in rows])
    got = {}
    for r in page_flow_conversion(df, tasks_df(spark, params)).collect():
        got.setdefault(r["task_id"], []).append(tuple(r)[1:])
    assert sorted(got) == [1, 2]
    timed = [dict(r, action_time=None if r["action_time"] in ("bad", "x") else r["action_time"]) for r in rows]
    assert sorted(got[1]) == _brute_force(timed, "2026-03-01", "2026-03-02", flow)
    assert sorted(got[2]) == _brute_force(timed, "2026-03-02", "2026-03-02", flow)
    assert any(n > 0 for _, _, _, _, n, _ in got[1])


def test_flows_are_decoded_like_other_parameters(spark):
    rows = [{"session_id": "s", "user_id": 1, "page_id": p, "date": "2026-03-01",
             "action_time": f"2026-03-01 1:00:0{i}"} for i, p in enumerate([1, 2, 1, 2, 3])]
    dates = '"startDate":["2026-03-01"],"endDate":["2026-03-01"]'
    flows = ['["1, 2 ,,3"]', '"[\\"1,2\\"]"', "12", "null", "[]", '["1"]', '["1,x"]', "[1]", '["1,2","3"]']
    params = [(i, f'{{{dates},"targetPageFlow":{f}}}') for i, f in enumerate(flows)]
    result = sorted(tuple(r) for r in page_flow_conversion(actions_df(spark, rows), tasks_df(spark, params)).collect())
    assert result == [(0, 1, 1, 2, 2, 2, 1.0), (0, 2, 2, 3, 2, 1, 0.5), (8, 1, 1, 2, 2, 2, 1.0)]
    assert page_flow_conversion(actions_df(spark, []), tasks_df(spark, params)).where("jump_count > 0").count() == 0
    assert page_flow_conversion(actions_df(spark, rows), tasks_df(spark, [])).count() == 0
