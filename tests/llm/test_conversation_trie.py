"""The conversation trie against one built in memory."""

import hashlib
import random
from collections import defaultdict

import pytest

from sessionlens.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def built_in_memory(conversations):
    """conv_id -> list of (role, text) as the rows that the trie should have."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, totals = [], {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words)
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        rows.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                     len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def made_up_conversations(n):
    """Invented turns that many conversations begin with, copies and conversations within others."""
    rng = random.Random(13)
    conversations = {}
    for conv_id in rng.sample(range(-50, 100_000), n):
        turns = [(rng.choice(["user", ""]), " ".join("x" * rng.randint(1, 2) for _ in range(rng.randint(0, 3)))) for _ in range(rng.randint(0, 5))]
        if conversations and rng.random() < 0.3:
            turns = rng.choice(list(conversations.values()))[:rng.randint(0, 5)] + turns[:2]
        conversations[conv_id] = turns
    return conversations


@pytest.mark.parametrize("short, block", [(1 << 14, 1 << 14), (60, 3)])
def test_trie_equals_one_built_in_memory(spark, monkeypatch, short, block):
    monkeypatch.setattr(trie, "BLOCK", block)
    conversations = made_up_conversations(300)
    rows = [(c, i if i else None, r or None, t or None, "") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "")], TURNS).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    result = [tuple(r) for r in trie.conversation_trie(turns, ids, short).collect()]
    assert sorted(result) == built_in_memory(conversations)


def test_list_ranks(spark):
    rng = random.Random(2)
    order = rng.sample(range(10_000), 2000)
    sizes = [rng.randint(1, 5) for _ in order]
    links = spark.createDataFrame(list(zip(order, [*order[1:], None], sizes)), "id long, next long, size long").repartition(3)
    positions = dict(map(tuple, trie.rank_list(links, short=20).collect()))
    assert [positions[i] for i in order] == [sum(sizes[:n]) for n in range(len(sizes))]


def test_table_without_rows(spark):
    assert trie.conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
