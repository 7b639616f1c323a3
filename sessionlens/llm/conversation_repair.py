"""Cheapest repair of damaged conversations, by iterative-deepening A*.

A sound conversation has an optional system turn and then pairs of a user's
turn and an assistant's. Each turn of a damaged one is kept, deleted or given
another role, and empty turns can be inserted. The search goes depth first
through the edits in ASCII order of their initials and gives up a path once its
cost and a lower bound for the rest exceed the current bound. Without a result
the bound rises to the least cost that was given up. The first path found is
therefore the cheapest, and the least in ASCII order among those.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits; a cut-off turn that stays costs extra.
RE_ROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

#: What the roles so far allow next. A conversation may end at START or ANSWERED.
START, AFTER_SYSTEM, ASKED, ANSWERED = range(4)
#: The state after each role's turn, by state; absent where the role may not follow.
FOLLOWS = {"s": {START: AFTER_SYSTEM}, "u": {START: ASKED, AFTER_SYSTEM: ASKED, ANSWERED: ASKED}, "a": {ASKED: ANSWERED}}
#: The role that a new or renamed turn gets, and the state after it, by state.
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (ASKED, ASKED, ANSWERED, ASKED)

#: Bytes of a conversation's texts kept in memory; the rest waits in a temporary file.
MEMORY = 1 << 24
#: Longest conversation whose repair is remembered for others with the same faults.
REMEMBERED = 64

FAULTS = ("blank", "duplicate", "truncated")
_SPACE = r"\x20\x09-\x0D"


def _keep(turn: str, state: int) -> tuple[int, int] | None:
    """Cost of keeping a turn and the state after it, or None if it can't stay as it is."""
    after = FOLLOWS.get(turn.lower(), {}).get(state)
    return None if after is None else (CUT_OFF if turn.isupper() or turn == "_" else 0, after)


def _lower_bounds(turns: str) -> array:
    """Least cost of the turns from each on, by state, if a conversation could end anywhere: 4 numbers a turn."""
    rest = array("q", bytes(8 * 4 * (len(turns) + 1)))
    for i in range(len(turns) - 1, -1, -1):
        turn, after = turns[i], 4 * (i + 1)
        if turn == "x":
            rest[4 * i:after] = array("q", [DELETE + rest[after + s] for s in range(4)])
            continue
        renamed = RE_ROLE + (CUT_OFF if turn.isupper() or turn == "_" else 0)
        best = []
        for s in range(4):
            kept = _keep(turn, s)
            best.append(min(DELETE + rest[after + s], renamed + rest[after + NEXT_STATE[s]],
                            kept[0] + rest[after + kept[1]] if kept else 1 << 60))
        rest[4 * i:after] = array("q", [min(best[s], INSERT + best[NEXT_STATE[s]]) for s in range(4)])
    return rest


def _search(turns: str, rest: array, bound: int) -> tuple[str | None, int]:
    """The first path within ``bound`` in ASCII order and its cost, or None and the least cost beyond the bound.

    Where no way on was found, ``rest`` is raised above what was left to
    spend: the table of lower bounds is also that of failed states.
    """
    beyond = 1 << 60
    path: list[str] = []
    stack = [[0, START, 0, 0]]  # turn, state, cost so far, number of edits tried here
    while stack:
        frame = stack[-1]
        i, state, cost, tried = frame
        if not tried:
            least = cost + rest[4 * i + state]
            if least > bound:
                beyond = min(beyond, least)
                stack.pop()
                if path:
                    path.pop()
                continue
            if i == len(turns) and state in (START, ANSWERED):
                return "".join(path), cost
        frame[3] += 1
        step = None
        turn = turns[i] if i < len(turns) else None
        late = CUT_OFF if turn and (turn.isupper() or turn == "_") else 0
        if tried == 0:
            step = turn and (i + 1, state, cost + DELETE, "D")
        elif tried == 1:
            step = (i, NEXT_STATE[state], cost + INSERT, "I")
        elif tried == 2:
            kept = _keep(turn, state) if turn and turn != "x" else None
            step = kept and (i + 1, kept[1], cost + kept[0], "K")
        elif tried == 3:
            step = turn and turn != "x" and (i + 1, NEXT_STATE[state], cost + RE_ROLE + late, "R")
        else:
            rest[4 * i + state] = bound - cost + 1
            beyond = min(beyond, bound + 1)
            stack.pop()
            if path:
                path.pop()
        if step:
            path.append(step[3])
            stack.append([*step[:3], 0])
    return None, beyond


def cheapest_edits(turns: str) -> tuple[str, int]:
    """The edits that repair a conversation at the least cost, and that cost.

    ``turns`` has a letter for each turn: its role's initial (s, u, a, or - for
    any other), in upper case (_ for -) if it is cut off, or x if it must go.
    The edits are D (delete), I (insert), K (keep) and R (change the role).
    """
    rest = _lower_bounds(turns)
    bound = rest[START]
    while True:
        edits, cost = _search(turns, rest, bound)
        if edits is not None:
            return edits, cost
        bound = cost


_remembered_edits = lru_cache(1 << 14)(cheapest_edits)


def _marked(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in order, in one partition, with their faults."""
    text = F.coalesce("text", F.lit(""))
    spoken = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", text)).alias("content"))
    again = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = (F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank").when(again, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "truncated"))
    return (spoken.repartition("conv_id").withColumn("fault", fault).drop("content")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))


class _Conversation:
    """One conversation as its turns arrive; long texts wait on disk."""

    def __init__(self, conv_id):
        self.conv_id, self.codes, self.last = conv_id, [], ""
        self.texts = tempfile.SpooledTemporaryFile(MEMORY)
        self.counts = dict.fromkeys(FAULTS, 0)
        self.illegal = self.distinct = 0
        self.first_turn = self.last_turn = None

    def add(self, turn, role: str, text: str, fault: str | None):
        initial = role[:1]
        if self.codes:
            self.illegal += self.last + initial not in ("su", "ua", "au")
        self.last = initial
        if turn is not None and turn != self.last_turn:
            self.distinct += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        code = initial if initial in ("s", "u", "a") else "-"
        if fault:
            self.counts[fault] += 1
            code = ("_" if code == "-" else code.upper()) if fault == "truncated" else "x"
        self.codes.append(code)
        pickle.dump((role, text), self.texts)

    @property
    def gaps(self) -> int:
        return 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct

    def edits(self) -> tuple[str, int]:
        codes = "".join(self.codes)
        return (_remembered_edits if len(codes) <= REMEMBERED else cheapest_edits)(codes)

    def repaired(self, edits: str) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of each turn that is there after ``edits``."""
        self.texts.seek(0)
        state = START
        for edit in edits:
            role, text = ("", "") if edit == "I" else pickle.load(self.texts)
            if edit == "K":
                state = FOLLOWS[role[0]][state]
            elif edit != "D":
                role, state = NEXT_ROLE[state], NEXT_STATE[state]
            if edit != "D":
                yield edit, role, text


def _conversations(batches) -> Iterator[_Conversation]:
    current = None
    for batch in batches:
        for conv_id, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
            if current is None or conv_id != current.conv_id:
                if current:
                    yield current
                current = _Conversation(conv_id)
            current.add(*turn)
    if current:
        yield current


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000, most_bytes: int = 1 << 24):
    """Rows as record batches of a bounded size."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += sum(len(x) for x in row if isinstance(x, str))
        if len(held) == size or weight > most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations of ``turns`` (conv_id, turn, role, text), see ``audit_conversations``.

    Returns one row per turn that is left or new: conv_id, position (from 0),
    edit (K, R or I), role and text. A conversation of which nothing is left
    has no row.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])

    def repair(batches):
        return _batches(((c.conv_id, i, *turn) for c in _conversations(batches)
                         for i, turn in enumerate(c.repaired(c.edits()[0]))), schema)

    return _marked(turns).mapInArrow(repair, "conv_id long, position long, edit string, role string, text string")


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text), and its cheapest repair.

    Turns are taken by number, those without one first; of equal numbers the
    smaller role, then the smaller text comes first. A turn is blank without a
    character other than white space, else a duplicate if its role and text
    came before, else truncated if it doesn't end on ``.``, ``!`` or ``?``.
    Blank turns and duplicates must be deleted. A missing role or text counts
    as empty.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated,
    illegal (neighbours whose roles may not follow each other), cost, audit (the
    edits' initials: D delete, I insert, K keep, R change the role) and
    repaired_sha256 (of the repaired ``role:text`` lines). ``conversations``
    names further conv_ids to report, with zeros and empty texts if they have
    no turn. A conversation streams through one task; its texts are never held
    in memory as a whole.
    """
    counts = ["gaps", *FAULTS, "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in counts),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def audit(batches):
        def rows():
            for c in _conversations(batches):
                edits, cost = c.edits()
                digest, line = hashlib.sha256(), ""
                for _, role, text in c.repaired(edits):
                    digest.update(f"{line}{role}:{text}".encode())
                    line = "\n"
                yield c.conv_id, c.gaps, *c.counts.values(), c.illegal, cost, edits, digest.hexdigest()
        return _batches(rows(), schema)

    audits = _marked(turns).mapInArrow(
        audit, f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
    if conversations is None:
        return audits
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    return ids.join(audits, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
