"""Attribution, funnels and baskets against brute force on small made-up logs."""

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from helpers import act, actions_df, users_df

from sessionlens.operators import purchases


def at(second, day=1, hour=9):
    return f"2026-03-{day:02d} {hour}:{second // 60:02d}:{second % 60:02d}"


def made_up_log(seed):
    """Rows with searches, clicks, orders and payments at few distinct times, so that many fall together."""
    rng = random.Random(seed)
    keywords = ["Tea", " tea ", "tea  pot", "TEA POT", "café", "café", "", "  ", None]
    rows = []
    for _ in range(600):
        ids = ",".join(str(rng.randint(0, 4)) for _ in range(rng.randint(0, 3)))
        kind = rng.choice(["search", "click", "order", "pay", "all", "view"])
        rows.append(act(
            rng.choice(["a", "b", "c", None]), rng.choice([1, 2, None]),
            rng.choice([at(rng.randint(0, 50), rng.randint(1, 2), rng.choice([9, 10, 23])), "no time"]), date="2026-03-01",
            keyword=rng.choice(keywords) if kind in ("search", "all") else None,
            category=rng.randint(0, 4) if kind in ("click", "all") else None,
            order_category_ids=ids if kind in ("order", "all") else None,
            pay_category_ids=ids + ",x" if kind in ("pay", "all") else None,
            pay_product_ids=ids if kind == "pay" else None))
    return rows


def typed(rows):
    """Usable rows with a sortable time and lists of numbers."""
    for r in rows:
        if r["session_id"] and r["user_id"] and r["action_time"] != "no time":
            day, clock = r["action_time"].split(" ")
            lists = {c: [int(x) for x in (r.get(c) or "").split(",") if x.isdigit()] for c in ("order_category_ids", "pay_category_ids", "pay_product_ids")}
            yield {**r, **lists, "ts": f"{day} {clock:0>8}"}


def plain(keyword):
    return " ".join(unicodedata.normalize("NFC", (keyword or "").lower()).split()) or None


@pytest.mark.parametrize("seed", [1, 2])
def test_orders_are_credited_to_the_latest_search(spark, seed):
    rows = made_up_log(seed)
    counts = defaultdict(lambda: [0, set(), 0, 0])
    usable = list(typed(rows))
    for r in usable:
        if key := plain(r["search_keyword"]):
            counts[key][0] += 1
            counts[key][1].add(r["session_id"])
        if r["order_category_ids"] or r["pay_category_ids"] or r["pay_product_ids"]:
            before = [(s["ts"], plain(s["search_keyword"])) for s in usable
                      if s["session_id"] == r["session_id"] and s["ts"] <= r["ts"] and plain(s["search_keyword"])]
            latest = min((k for t, k in before if t == max(before)[0]), default=None)
            counts[latest][2] += bool(r["order_category_ids"])
            counts[latest][3] += bool(r["pay_category_ids"] or r["pay_product_ids"])
    result = {r.keyword: tuple(r)[1:] for r in purchases.search_attribution(actions_df(spark, rows)).collect()}
    assert result == {k: (n, len(s), o, p) for k, (n, s, o, p) in counts.items()}


@pytest.mark.parametrize("seed", [3, 4])
def test_funnel_steps_follow_each_other(spark, seed):
    rows = made_up_log(seed)
    usable, counts = list(typed(rows)), defaultdict(lambda: [0, 0, 0])
    for session in "abc":
        own = [r for r in usable if r["session_id"] == session]
        for c in range(5):
            clicks = [r["ts"] for r in own if r["click_category_id"] == c]
            if clicks:
                orders = [r["ts"] for r in own if c in r["order_category_ids"] and r["ts"] >= min(clicks)]
                paid = orders and any(c in r["pay_category_ids"] and r["ts"] >= min(orders) for r in own)
                counts[c] = [x + y for x, y in zip(counts[c], (1, bool(orders), bool(paid)))]
    result = {r.category_id: tuple(r)[1:] for r in purchases.category_funnel(actions_df(spark, rows)).collect()}
    assert result == {c: (*n, n[1] / n[0], n[2] / n[1] if n[1] else None) for c, n in counts.items()}


def test_steps_at_one_moment_count_and_an_early_order_does_not(spark):
    rows = [act("a", 1, at(5), category=1, order_category_ids="1", pay_category_ids="1"),
            act("b", 1, at(1), order_category_ids="1"), act("b", 1, at(2), category=1), act("b", 1, at(3), pay_category_ids="1")]
    assert [tuple(r) for r in purchases.category_funnel(actions_df(spark, rows)).collect()] == [(1, 2, 1, 1, 0.5, 1.0)]


@pytest.mark.parametrize("block", [1, 3, 256])
def test_no_pair_of_a_large_basket_is_lost(spark, block):
    rng = random.Random(5)
    baskets = {s: rng.sample(range(-5, 40), n) for s, n in enumerate([1, 2, 5, 30, 45])}
    table = spark.createDataFrame([(str(s), p) for s, b in baskets.items() for p in b], "session_id string, product_id long")
    expected = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    assert {(r.a, r.b): r.n for r in purchases.product_pairs(table, block).collect()} == expected


def test_the_best_partners_are_ranked(spark):
    baskets = {"a": "1,2,3,2", "b": " 1 , 2", "c": "3,,1", "d": "9", "e": "x"}
    rows = [act(s, 1, None, pay_product_ids=p) for s, p in baskets.items()] * 2
    result = sorted(tuple(r) for r in purchases.bought_together(actions_df(spark, rows), k=1).collect())
    assert result == [(1, 1, 2, 2, 2 / 3), (2, 1, 1, 2, 1.0), (3, 1, 1, 2, 1.0)]


def test_products_of_a_city(spark):
    users = users_df(spark, [(u, 30, "nurse", c, "female") for u, c in [
        (1, " Caf\u00e9  Town"), (1, "cafe\u0301 town"), (1, "Other"), (2, "CAF\u00c9 TOWN "), (3, "caf\u00e9 town"), (4, None), (5, "  "), (6, "other")]])
    rows = [act(None, u, None, pay_product_ids=p) for u, p in [(1, "7,8,7"), (1, "7"), (2, "8,x"), (3, "x"), (4, "8"), (5, "8"), (None, "9"), (9, "9")]]
    result = sorted(tuple(r) for r in purchases.city_top_products(actions_df(spark, rows * 2), users, k=2).collect())
    assert result == [("caf\u00e9 town", 1, 8, 2, 1.0), ("caf\u00e9 town", 2, 7, 1, 0.5), ("other", 1, 7, 1, 1.0), ("other", 2, 8, 1, 1.0)]


def test_empty_log(spark):
    empty = actions_df(spark, [])
    for report in (purchases.search_attribution, purchases.category_funnel, purchases.bought_together):
        assert report(empty).collect() == []
    assert purchases.city_top_products(empty, users_df(spark, [])).collect() == []
