"""Best-fit packing: place all documents' tokens into as few fixed-length sequences as possible.

Only the lengths matter for packing, and there are at most ``capacity`` of
them. So the search runs over a histogram of lengths, whatever the size of the
corpus, and yields fillings with the number of sequences that use each. The
pieces then find their places in parallel, by their rank among the pieces of
the same length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.storage import stored
from sessionlens.llm.tokens import word_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces of one length that are ranked together; a more frequent length is ranked in several cells.
CELL_ROWS = 500_000

Filling = tuple[int, ...]


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, Filling]]:
    """Best-fit decreasing over a histogram: (number of sequences, lengths in each) pairs."""
    by_room: dict[int, list[list]] = {capacity: [[sum(counts.values()), ()]]}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min(r for r, bins in by_room.items() if r >= length and bins)
            bins, filling = by_room[room][-1]
            fit = min(room // length, left)
            used = min(bins, left // fit)
            by_room[room][-1][0] -= used
            if not by_room[room][-1][0]:
                by_room[room].pop()
            by_room.setdefault(room - fit * length, []).append([used, filling + (length,) * fit])
            left -= used * fit
    return [(bins, filling) for group in by_room.values() for bins, filling in group if filling]


def completions(lengths: list[int], counts: dict[int, int], room: int, slack: int, width: int,
                steps: int) -> tuple[list[tuple[int, Filling]], bool, int]:
    """Undominated ways to fill ``room``, wasting at most ``slack``; least waste, then fewest pieces first.

    ``lengths`` ascend. A filling is dominated if some of its pieces could be
    swapped for one larger unused length without overflowing: the swap keeps
    the small, flexible pieces for later. A small ``width`` looks at the most
    promising fillings only; the second value says whether these are all, the
    third how many steps of at most ``steps`` it took.
    """
    found: list[tuple[int, Filling]] = []
    stack: list[tuple[int, Filling]] = [(room, ())]
    tries, taken, whole = 60 * width, 0, True
    while stack and tries and taken < steps:
        left, filling = stack.pop()
        top = bisect_right(lengths, min(left, filling[-1] if filling else left))
        bottom = max(0, top - 12 * width)
        whole &= not bottom
        fits = [x for x in reversed(lengths[bottom:top]) if filling.count(x) < counts[x]]
        taken += 1 + len(fits)
        if not fits:
            tries -= 1
            if left <= slack and not _dominated(filling, left, lengths):
                found.append((left, filling))
                if not left and len(filling) <= 1:  # at least as good as any other
                    return [(left, filling)], True, taken
                if not left and len(filling) == 2 and width == 1:
                    break
            continue
        stack += [(left - x, (*filling, x)) for x in reversed(fits)]
    return sorted(found, key=lambda x: (x[0], len(x[1]))), whole and not stack, taken


def _dominated(filling: Filling, waste: int, lengths: list[int]) -> bool:
    for n in range(1, min(len(filling), 3) + 1):
        for part in combinations(filling[:8], n):
            total = sum(part)
            at = bisect_right(lengths, total + waste) - 1
            if at >= 0 and lengths[at] >= total + (n == 1) and lengths[at] not in filling:
                return True
    return False


def complete_bins(counts: dict[int, int], capacity: int, nodes: int = 6000) -> list[tuple[int, Filling]]:
    """Fillings for all pieces, by bin completion with branch and bound.

    Fills the sequence of the largest remaining piece in each undominated way,
    as often as the counts allow or once, and backtracks when the waste so far
    rules out fewer sequences than the best solution known. That is best-fit
    decreasing at first. The search starts with the most promising fillings of
    each sequence and is repeated with twice as many until it has tried all,
    which proves the best solution, or has used up its ``nodes``.
    """
    best = best_fit(counts, capacity)
    best_bins = sum(n for n, _ in best)
    total = sum(length * n for length, n in counts.items())
    least = -(-total // capacity)
    width, whole = 1, False
    while best_bins > least and nodes > 0 and not whole:
        better, whole, nodes = _search(counts, capacity, best_bins, width, nodes)
        if better:
            best, best_bins = better, sum(n for n, _ in better)
        width *= 2
    return best


def _search(counts: dict[int, int], capacity: int, best_bins: int, width: int,
            nodes: int) -> tuple[list[tuple[int, Filling]], bool, int]:
    """The best solution with fewer than ``best_bins`` sequences, if any; whether all was tried; the nodes left."""
    best: list[tuple[int, Filling]] = []
    total = sum(length * n for length, n in counts.items())
    least = -(-total // capacity)
    left = Counter(counts)
    path: list[tuple[int, Filling, int, Iterator]] = []
    waste, whole = 0, True

    def branches() -> Iterator[tuple[int, Filling, bool]]:
        nonlocal nodes, whole
        lengths = sorted(x for x, n in left.items() if n)
        largest = lengths[-1]
        left[largest] -= 1
        slack = (best_bins - 1) * capacity - total - waste
        found, all_found, steps = completions([x for x in lengths if left[x]], left, capacity - largest, slack,
                                              width, 100 * max(nodes, 100))
        left[largest] += 1
        if width > 1:
            nodes -= steps // 100
        repeats = (False, True) if width > 1 else (False,)
        whole &= all_found and len(found) <= 4 * width and width > 1
        return iter([(w, (largest, *filling), once) for w, filling in found[:4 * width] for once in repeats])

    options = branches()
    while best_bins > least and nodes > 0:
        nodes -= 1
        step = next(options, None)
        if step is None:
            if not path:
                return best, whole, nodes
            used, filling, lost, options = path.pop()
            waste -= lost
            for x in filling:
                left[x] += used
            continue
        lost, filling, once = step
        room_for_waste = (best_bins - 1) * capacity - total - waste
        used = min(left[x] // n for x, n in Counter(filling).items())
        if lost:
            used = min(used, room_for_waste // lost)
        if once:
            used = min(used - 1, 1)  # a single use is new only where more are possible
        if used <= 0:
            continue
        path.append((used, filling, lost * used, options))
        waste += lost * used
        for x in filling:
            left[x] -= used
        if any(left.values()):
            options = branches()
        else:
            best = [(n, f) for n, f, _, _ in path]
            best_bins = sum(n for n, _ in best)
            options = iter(())
    return best, False, nodes


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece: a document's ids and ``end_id``, cut only where they exceed ``capacity``."""
    def cut(batches):
        encoder = word_ids(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Places every document of ``docs`` (doc_id, text) in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start (the document's ids before
    it), length, ids_crc32, sequence_id and offset (its place there, gapless
    from 0). Null and empty texts are one piece that holds ``end_id`` alone.
    Null or repeated doc_ids are placed like any other; an empty table gives
    an empty result. Other columns are ignored.
    """
    pieces = stored(cut_documents(docs, tokenizer, capacity, end_id), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    places = []  # length, rank of the first piece, pieces in each sequence, first sequence, offset there
    ranks: Counter[int] = Counter()
    sequence = 0
    for bins, filling in complete_bins(counts, capacity):
        offset = 0
        for length, n in sorted(Counter(filling).items(), reverse=True):
            places.append((length, ranks[length], n, sequence, offset))
            ranks[length] += n * bins
            offset += n * length
        sequence += bins
    table = np.array(sorted(places), np.int64).reshape(-1, 5)

    cells = F.lit(1)
    for length, n in counts.items():
        if n > CELL_ROWS:
            cells = F.when(F.col("length") == length, -(-n // CELL_ROWS)).otherwise(cells)
    pieces = pieces.withColumn("_cell", F.pmod(F.xxhash64("doc_id", "piece"), cells))
    before = Window.partitionBy("length").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (pieces.groupBy("length", "_cell").count()
              .select("length", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    in_cell = Window.partitionBy("length", "_cell").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("_rank", F.row_number().over(in_cell) - 1)
              .join(starts, ["length", "_cell"])
              .withColumn("_rank", F.col("_rank") + F.col("_before"))
              .select("doc_id", "piece", "start", "length", "ids_crc32", "_rank"))

    def place(batches):
        keys = table[:, 0] << 40 | table[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "_rank"))
            row = table[np.searchsorted(keys, length << 40 | rank, side="right") - 1]
            nth = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 3] + nth // row[:, 2]),
                 pa.array(row[:, 4] + nth % row[:, 2] * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, PIECES + ", sequence_id long, offset long")
