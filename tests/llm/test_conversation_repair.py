"""Conversation repair against a search through all edits."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from sessionlens.llm.conversation_repair import audit_conversations, cheapest_edits, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def all_edits(turns):
    """The cheapest edits, least in ASCII order, found by uniform-cost search over the roles so far."""
    heap = [(0, "", 0, "")]
    done = set()
    while heap:
        cost, edits, i, roles = heapq.heappop(heap)
        if i == len(turns) and SOUND.fullmatch(roles):
            return edits, cost
        if (i, roles) in done:
            continue
        done.add((i, roles))
        options = [(5, "I", i, r) for r in "ua"]
        if i < len(turns):
            options.append((2, "D", i + 1, ""))
            if turns[i] != "x":
                late = 5 * (turns[i] in "SUA_")
                options.append((late, "K", i + 1, turns[i].lower()))
                options += [(1 + late, "R", i + 1, r) for r in "ua"]
        for price, edit, at, role in options:
            new = roles + role
            if SOUND.fullmatch(new) or SOUND.fullmatch(new + "a") or SOUND.fullmatch(new + "ua"):
                heapq.heappush(heap, (cost + price, edits + edit, at, new))


def test_short_conversations_equal_a_full_search():
    for n in range(4):
        for turns in itertools.product("suaSUA-_x", repeat=n):
            assert cheapest_edits("".join(turns)) == all_edits("".join(turns))


def test_longer_conversations_equal_a_full_search():
    rng = random.Random(11)
    for _ in range(150):
        turns = "".join(rng.choices("suaUAx-", [1, 6, 5, 1, 1, 1, 1], k=rng.randint(5, 11)))
        assert cheapest_edits(turns) == all_edits(turns)


def test_very_long_conversations():
    assert cheapest_edits("ua" * 20000) == ("K" * 40000, 0)
    edits, cost = cheapest_edits("u" * 9999)
    assert cost == 5001 and len(edits) == 9999 and set(edits) == {"D", "K", "R"}


# Invented turns, damaged on purpose.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
    (2, 0, "user", "Hello."), (2, 1, "user", "Hello."), (2, 4, "assistant", "Good day! "), (2, 5, "user", " \n"),
    (3, None, "user", "First."), (3, 7, "user", "Second."), (3, 7, "user", "cut off"),
    (4, 2, None, None), (4, 3, "tool", "42."), (None, 1, "user", "Nobody's."), (None, 2, "assistant", "Reply."),
]
SCHEMA = "conv_id long, turn long, role string, text string, fault string"


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*t, "other column") for t in TURNS], SCHEMA).repartition(4)


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_audits(spark, turns):
    ids = spark.createDataFrame([(1,), (9,), (9,), (2,), (3,), (4,), (None,)], "conv_id long")
    rows = {r[0]: tuple(r)[1:] for r in audit_conversations(turns, ids).collect()}
    assert rows == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Why?", "assistant:Because.")),
        2: (2, 1, 1, 0, 1, 4, "KDKD", sha("user:Hello.", "assistant:Good day! ")),
        # Of equal turn numbers the smaller text comes first.
        3: (0, 0, 0, 1, 2, 3, "KRD", sha("user:First.", "assistant:Second.")),
        4: (0, 1, 0, 0, 1, 4, "DD", sha("")),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Nobody's.", "assistant:Reply.")),
    }


def test_repaired_turns(turns):
    rows = sorted(tuple(r) for r in repair_conversations(turns).where("conv_id = 3").collect())
    assert rows == [(3, 0, "K", "user", "First."), (3, 1, "R", "assistant", "Second.")]


def test_long_texts_and_tables_without_rows(spark, turns):
    long = spark.createDataFrame([(1, i, ("user", "assistant")[i % 2], f"{i} " + "long text " * 200_000 + ".") for i in range(12)], "conv_id long, turn long, role string, text string")
    row = audit_conversations(long).first()
    assert row.audit == "K" * 12
    assert row.repaired_sha256 == sha(*(f"{r.role}:{r.text}" for r in long.orderBy("turn").collect()))
    assert audit_conversations(turns.limit(0)).collect() == []
