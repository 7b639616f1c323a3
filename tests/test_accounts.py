"""Groups of accounts that share sessions, on small made-up logs."""

import random

import pytest
from helpers import act, actions_df

from sessionlens.operators.accounts import linked_accounts


def groups(pairs):
    """(group_id, group_size) per user, by merging the users of each session one after the other."""
    group = {u: {u} for _, u in pairs}
    for session in {s for s, _ in pairs}:
        users = [u for s, u in pairs if s == session]
        merged = set().union(*(group[u] for u in users))
        group.update(dict.fromkeys(merged, merged))
    return {u: (min(g), len(g)) for u, g in group.items()}


def check(spark, pairs):
    rows = [act(str(s), u, None) for s, u in pairs] + [act(None, 1000, None), act("1", None, None)]
    result = {r.user_id: (r.group_id, r.group_size) for r in linked_accounts(actions_df(spark, rows)).collect()}
    assert result == groups(pairs)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_sessions(spark, seed):
    rng = random.Random(seed)
    check(spark, [(rng.randint(0, 150), rng.randint(-100, 100)) for _ in range(240)])


def test_a_long_chain_is_one_group(spark):
    order = list(range(60))
    random.Random(3).shuffle(order)
    check(spark, [(i, u) for i, pair in enumerate(zip(order, order[1:])) for u in pair])


def test_one_session_of_many_accounts_and_accounts_alone(spark):
    check(spark, [(0, u) for u in range(300)] * 2 + [(u, u) for u in range(400, 420)])


def test_empty_log(spark):
    assert linked_accounts(actions_df(spark, [])).collect() == []
