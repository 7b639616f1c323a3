"""SentencePiece encoding with merge dropout, and its decoding.

A BPE model joins neighbouring pieces in the order of their scores. With merge
dropout, each candidate is skipped with a given probability, so that a word is
cut in different ways and a language model learns its parts. Here a keyed hash
decides, anew at every place of every document: the same seed gives the same
pieces again on any machine.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
import re
import struct
import sys
import zlib
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sessionlens.llm.tokens import MOST_WORDS

SPACE = "▁"
#: Pieces never reach across the start of a run of spaces or a line break.
UNITS = re.compile("\n| +[^ \n]*|[^ \n]+")

#: Random numbers that are drawn at a time.
DRAWS = 4096
#: Units of so many characters are not remembered, and are cut alone.
LONG = 64
#: So many characters are taken from a table at a time, and so many of them are encoded together; bounds the memory.
TAKEN, TOGETHER = 1 << 25, 1 << 22
#: Fewer texts than this are encoded one by one, which is then faster.
FEW = 48
#: Stands where no piece starts, and for characters that the vocabulary lacks.
NOTHING = (1 << 24) - 1
#: Comes after every merge.
NO_MERGE = (1 << 63) - 1


class PieceModel:
    """Vocabulary of a BPE model with byte fallback."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = [b""] * size
        for piece, i in self.ids.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded, whatever merges were skipped."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))[1:].decode()


class MergeTable:
    """The merges of a model in arrays, to look up many pairs of pieces at once.

    A merge is one number: its order among all, then 16 bits for the place of its
    first piece, then 24 bits for the id of the joined piece. The smallest comes first.
    """

    def __init__(self, model: PieceModel):
        ids, order = model.ids, {rank: i for i, rank in enumerate(sorted({*model.ranks.values()}))}
        rows = defaultdict(list)
        for piece, rank in model.ranks.items():
            for i in range(1, len(piece)):
                if piece[:i] in ids and piece[i:] in ids:
                    rows[ids[piece[:i]]].append((ids[piece[i:]], order[rank] << 40 | ids[piece]))
        # Each left piece has a row with a place for every right piece; rows lie over each other where both have room.
        size, rng = len(model.bytes) + 1, np.random.default_rng(0)
        self.nothing = size - 1
        self.first = np.zeros(size, np.int64)
        self.left = np.full(size + 8 * sum(map(len, rows.values())), -1)
        self.merges = np.full(len(self.left), NO_MERGE)
        for left, row in sorted(rows.items(), key=lambda x: -len(x[1])):
            rights, merges = np.array(row).T
            for tries in itertools.count(1):
                at = rights + rng.integers(len(self.left) - size + 1)
                if (self.left[at] < 0).all():
                    break
                if tries % 500 == 0:
                    self.left = np.concatenate([self.left, np.full(len(self.left), -1)])
                    self.merges = np.concatenate([self.merges, np.full(len(self.merges), NO_MERGE)])
            self.left[at], self.merges[at], self.first[left] = left, merges, at[0] - rights[0]
        self.letters = np.full(sys.maxunicode + 1, self.nothing)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        self.letters[ord(" ")], self.letters[ord(SPACE)] = self.letters[ord(SPACE)], self.nothing

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merges of pieces with those after them, at place 0."""
        at = self.first[left] + right
        merges = self.merges[at]
        merges[self.left[at] != left] = NO_MERGE
        return merges


def drawn(first: int, key: bytes, dropout: float) -> np.ndarray:
    """Whether to skip each of the DRAWS merges from ``first`` on among all that a text's encoding comes to."""
    return np.frombuffer(hashlib.shake_128(b"%d/%b" % (first, key)).digest(2 * DRAWS), "<u2") < round(dropout * 65536)


def skipped_merges(key: bytes, dropout: float) -> Iterator[float]:
    """Numbers, ascending, of the merges to skip; endless."""
    if not round(dropout * 65536):
        yield from itertools.repeat(math.inf)
    for first in itertools.count(0, DRAWS):
        yield from (np.flatnonzero(drawn(first, key, dropout)) + first).tolist()


def inner_text(unit: str) -> str:
    """A unit as the model spells it; a space sign in the text itself is hidden, as it would come back as a space."""
    return unit.replace(SPACE, "\0").replace(" ", SPACE)


class Segmenter(dict):
    """Cuts units of text into ids, as little-endian 32-bit numbers.

    Remembers what each short unit gives for the merges skipped in it, counted
    from its first: a unit alone stands for none, else it is a pair with their
    numbers. Which merges are skipped is up to the text, never remembered.
    """

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        self.table = MergeTable(model)

    def __missing__(self, cut: str | tuple[str, tuple[int, ...]]) -> tuple[int, bytes]:
        """How many merges come up in a short unit, and its ids."""
        unit, skipped = (cut, ()) if isinstance(cut, str) else cut
        rank, merges = self.model.ranks.get, 0
        pieces = list(inner_text(unit))
        ranks = [rank(a + b, math.inf) for a, b in itertools.pairwise(pieces)]
        while ranks and (best := min(ranks)) < math.inf:
            at = ranks.index(best)
            merges += 1
            if merges - 1 in skipped:
                ranks[at] = math.inf
                continue
            pieces[at] += pieces.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank(pieces[at - 1] + pieces[at], math.inf)
            if at < len(ranks):
                ranks[at] = rank(pieces[at] + pieces[at + 1], math.inf)
        self[cut] = result = merges, self.pack(pieces, unit)
        return result

    def pack(self, pieces: list[str], unit: str) -> bytes:
        """Ids of the pieces of a unit; what the vocabulary lacks is written in bytes."""
        try:
            ids = [*map(self.model.ids.__getitem__, pieces)]
        except KeyError:
            ids, at = [], 0
            for piece in pieces:
                raw = SPACE if piece == "\0" and unit[at] == SPACE else piece
                ids += [self.model.ids[piece]] if piece in self.model.ids else [self.model.byte_ids[b] for b in raw.encode()]
                at += len(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def segment(self, unit: str, at: int, skip: float, skips: Iterator[float]) -> tuple[int, bytes, float]:
        """Merges that come up in a unit of any length, its ids, and the next merge to skip after it.

        ``at`` is the number of its first merge, ``skip`` the next to skip and ``skips`` has those after.
        """
        text, ranks, merge = inner_text(unit), self.model.ranks, at
        after = [*range(1, len(text) + 1), 0]  # where the piece that starts here ends; 0: none starts here
        before = list(range(-1, len(text)))
        agenda = [(ranks[text[i:i + 2]], i, i + 1, i + 2) for i in range(len(text) - 1) if text[i:i + 2] in ranks]
        heapify(agenda)
        while agenda:
            _, start, middle, end = heappop(agenda)
            if after[start] != middle or after[middle] != end:
                continue
            merge += 1
            if merge > skip:
                skip = next(skips)
                continue
            after[start], after[middle], before[end] = end, 0, start
            if start and (rank := ranks.get(text[before[start]:end])) is not None:
                heappush(agenda, (rank, before[start], start, end))
            if end < len(text) and (rank := ranks.get(text[start:after[end]])) is not None:
                heappush(agenda, (rank, start, end, after[end]))
        pieces = [text[i:end] for i, end in enumerate(after) if end]
        return merge - at, self.pack(pieces, unit), skip

    def encode(self, texts: list[str], keys: list[bytes], dropout: float) -> list[np.ndarray]:
        """Ids of whole texts; each one's key decides which merges are skipped."""
        found = [np.zeros(0, "<u4")] * len(texts)
        order = sorted((i for i, text in enumerate(texts) if text), key=lambda i: len(texts[i]))
        while order:
            alike, chars = [], 0  # texts of like length end at about the same time
            while order and chars < TOGETHER:
                alike.append(order.pop())
                chars += len(texts[alike[-1]])
            spaced, their_keys = [" " + texts[i] for i in alike], [keys[i] for i in alike]
            if len(alike) < FEW:
                ids = (self.encode_alone(text, key, dropout) for text, key in zip(spaced, their_keys))
            else:
                ids = self.encode_together(spaced, their_keys, dropout)
            for i, x in zip(alike, ids):
                found[i] = x
        return found

    def encode_alone(self, text: str, key: bytes, dropout: float, start: int = 0, at: int = 0) -> np.ndarray:
        """Ids of a text from the unit on that starts at ``start``, with ``at`` merges before it."""
        if len(self) > MOST_WORDS:
            self.clear()
        skips = skipped_merges(key, dropout)
        skip, found = next(skips), []
        while skip < at:
            skip = next(skips)
        for unit in UNITS.findall(text, start):
            if len(unit) < LONG:
                merges, ids = self[unit]
                if skip < at + merges:
                    skipped = ()
                    while skip < at + merges:
                        skipped += (skip - at,)
                        merges, ids = self[unit, skipped]
                        skip = next(skips)
            else:
                merges, ids, skip = self.segment(unit, at, skip, skips)
            at += merges
            found.append(ids)
        return np.frombuffer(b"".join(found), "<u4")

    def encode_together(self, texts: list[str], keys: list[bytes], dropout: float) -> list[np.ndarray]:
        """What ``encode_alone`` gives for each of these texts.

        Which merges are skipped in a unit depends on how many came before it, so a
        text is cut from start to end. Many texts advance at once, by a merge each.
        """
        table, nothing, count = self.table, self.table.nothing, len(texts)
        firsts = np.cumsum([0, *map(len, texts)])
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        space, line = chars == ord(" "), chars == ord("\n")
        starts = line | space
        starts[1:] = line[1:] | line[:-1] | (space[1:] & ~space[:-1])
        starts[firsts[:-1]] = True
        unit_chars = np.append(np.flatnonzero(starts), len(chars))
        sizes, bounds = np.diff(unit_chars), np.searchsorted(unit_chars, firsts)
        sizes = np.append(sizes, 0)
        width = int(min(sizes.max(), LONG - 1))
        rows = np.arange(width)[:, None]

        places = np.arange(len(chars)) + np.cumsum(starts)  # there is an empty place before each unit
        units = np.append(places[unit_chars[:-1]], places[-1] + 2)
        pieces = np.full(places[-1] + 2 + width, nothing)
        pieces[places] = table.letters[chars]
        lacking = places[pieces[places] == nothing]
        merges = np.append(table.find(pieces[:-1], pieces[1:]), NO_MERGE)
        before, after = np.arange(-1, len(pieces) - 1), np.arange(1, len(pieces) + 1)

        # Which merges to skip, for all texts one after the other; few texts come to more merges than characters.
        blocks = [-(-(n + 4 * LONG) // DRAWS) for n in np.diff(firsts).tolist()]
        draws = np.cumsum([0, *blocks]) * DRAWS
        skips = np.concatenate([drawn(i * DRAWS, key, dropout) for key, n in zip(keys, blocks) for i in range(n)])

        reached, merged = bounds[:-1] - 1, draws[:-1].copy()  # each text's unit, and the merges before it
        text, number = np.arange(count), draws[:-1].copy()
        first = np.zeros(count, np.int64)  # where the unit starts
        coming = np.full((width, count), NO_MERGE)  # a column for each text that still advances
        cells = coming.reshape(-1)
        while len(text) >= FEW:
            best = coming.min(0)
            ready = best < NO_MERGE
            lane = np.flatnonzero(~ready)
            if lane.size:
                ended = text[lane]
                reached[ended] += 1
                merged[ended] = number[lane]
                unit = reached[ended]
                stop = (unit == bounds[ended + 1]) | (number[lane] + 3 * LONG > draws[ended + 1]) | (sizes[unit] >= LONG)
                if stop.any():
                    unit, lane, gone = unit[~stop], lane[~stop], lane[stop]
                first[lane] = units[unit]
                size = sizes[unit]
                row = rows[:size.max(initial=0)]
                coming[:len(row), lane] = np.where(row < size, merges[units[unit] + row] | row << 24, NO_MERGE)
                if stop.any():
                    left = np.ones(len(text), bool)
                    left[gone] = False
                    text, number, first, coming = text[left], number[left], first[left], coming.compress(left, 1)
                    cells = coming.reshape(-1)
                    continue
            n, lane = len(text), np.flatnonzero(ready)
            best = best[lane]
            row = best >> 24 & 0xFFFF
            cells[row * n + lane] = NO_MERGE
            joined = ~skips[number[lane]]
            number += ready
            lane, best, row = lane[joined], best[joined], row[joined]
            new, base = best & 0xFFFFFF, first[lane]
            at = base + row
            middle, start = after[at], before[at]
            end = after[middle]
            pieces[at], pieces[middle], after[at], before[end] = new, nothing, end, at
            cells[(middle - base) * n + lane] = NO_MERGE
            cells[row * n + lane] = table.find(new, pieces[end]) | row << 24
            inner = np.flatnonzero(start >= base)
            start, lane = start[inner], lane[inner]
            row = start - base[inner]
            cells[row * n + lane] = table.find(pieces[start], new[inner]) | row << 24
        reached = np.maximum(reached, bounds[:-1])

        found = (pieces != nothing).astype(np.int64)
        unknown = chars[table.letters[chars] == nothing]
        found[lacking] = 1 + (unknown > 0x7F) + (unknown > 0x7FF) + (unknown > 0xFFFF)
        in_bytes = np.zeros(len(pieces), bool)
        in_bytes[lacking] = True
        ids = np.repeat(pieces, found).astype("<u4")
        raw = np.frombuffer(unknown.tobytes().decode("utf-32-le").encode(), np.uint8)
        ids[np.repeat(in_bytes, found)] = np.array(self.model.byte_ids)[raw]
        ends = np.append(0, found.cumsum())
        results = []
        for i in range(count):
            cut = ids[ends[units[bounds[i]]]:ends[units[reached[i]]]]
            if reached[i] < bounds[i + 1]:
                rest = self.encode_alone(texts[i], keys[i], dropout, unit_chars[reached[i]] - firsts[i], merged[i] - draws[i])
                cut = np.concatenate([cut, rest])
            results.append(cut)
        return results


@functools.cache
def segmenter(path: str) -> Segmenter:
    """This process's segmenter for a model; it outlives the task."""
    return Segmenter(PieceModel(path))


def encode_documents(docs: DataFrame, model: str, seed: int = 0, dropout: float = 0.1) -> DataFrame:
    """Encodes every text of ``docs`` (doc_id, text): doc_id, n_tokens, ids and decoded_crc32.

    ``seed`` chooses the segmentation; take another in each epoch. Within it, a
    word is cut anew wherever it occurs, by document and place. ``decoded_crc32``
    is that of the text decoded from ``ids``, which equals the input. Null counts
    as empty, which has no ids. Each row gives one row, whatever its doc_id.
    """
    def run(batches):
        pieces = segmenter(model)
        for batch in batches:
            taken = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // TAKEN
            for start, end in itertools.pairwise([0, *(np.flatnonzero(np.diff(taken)) + 1).tolist(), len(batch)]):
                rows = batch.slice(start, end - start)
                texts = [text or "" for text in rows["text"].to_pylist()]
                found = pieces.encode(texts, [f"{seed}/{doc_id}".encode() for doc_id in rows["doc_id"].to_pylist()], dropout)
                for first in range(0, len(rows), 500):
                    part, ids = rows.slice(first, 500), found[first:first + 500]
                    sums = [zlib.crc32(pieces.model.decode(x).encode()) for x in ids]
                    sizes = np.array([len(x) for x in ids], np.int64)
                    lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()),
                                                     pa.array(np.concatenate([*ids, np.zeros(0, "<u4")]).astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes), lists, pa.array(sums, pa.int64())],
                                                     ["doc_id", "n_tokens", "ids", "decoded_crc32"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, decoded_crc32 long"))
