"""Removal of passages that occur earlier in the corpus, by suffix arrays in a logarithmic family of levels.

A full suffix array over all bytes would be many times the corpus. Most
suffixes can't match anything, so they are sieved first:

1. Every ``length``-byte string is represented by one short piece inside it,
   the piece with the smallest hash. Equal strings choose equal pieces. Runs
   of strings that share a piece are one *stretch* of text.
2. Stretches whose piece occurs nowhere else are unique and go no further.
3. The others are dealt out by their piece and read in corpus order. Each batch
   gets a suffix array, which is scanned against the levels of the index for
   strings seen before, and then becomes a level itself. Levels of like size
   are merged, so there are only logarithmically many.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.columns import any_columns
from sessionlens.llm.storage import stored
from sessionlens.llm.words import mix, text_blocks

#: Bytes of the piece that represents a string.
PIECE = 32
#: Bytes of text searched for stretches at a time; longer texts are cut, with an overlap.
BLOCK = 1 << 19
#: Bytes of text whose stretches meet in one group, and whose repeated strings are scanned in one task. A scan holds
#: 16 bytes for each string and up to three times that while levels are merged.
GROUP, SCAN = 1 << 23, 1 << 24
#: Stands for a missing doc_id: such rows come first.
NO_ID = -(1 << 63)

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(10).integers(1, 1 << 63, (2, 256), dtype=np.uint64)


class Rolling:
    """Hashes of any strings in ``data``, each in constant time."""

    powers = inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTES[0]):
        if len(data) > len(Rolling.powers):
            size = max(len(data), 2 * len(Rolling.powers), 1 << 16)
            Rolling.powers = np.cumprod(np.full(size, _BASE, np.uint64))
            Rolling.inverse = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * Rolling.powers[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the strings from ``starts`` up to ``ends``."""
        return mix((self.sums[ends] - self.sums[starts]) * Rolling.inverse[starts])


def find_stretches(data: np.ndarray, bounds: np.ndarray, length: int):
    """Stretches of a block of texts: text number, first string's start in the text, number of strings, piece, content.

    The last two are hashes. Texts shorter than ``length`` have no stretch.
    """
    piece = min(PIECE, length)
    pieces = len(data) - piece + 1
    open_ends = np.zeros(len(data) + 1, np.int32)
    whole = np.diff(bounds) >= length
    np.add.at(open_ends, bounds[:-1][whole], 1)
    np.add.at(open_ends, bounds[1:][whole] - length + 1, -1)
    valid = np.cumsum(open_ends[:-1]) > 0
    if not valid.any():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    rolling = Rolling(data)
    hashes = (rolling.sums[piece:] - rolling.sums[:pieces]) * Rolling.inverse[:pieces]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xFF51AFD7ED558CCD)
    # The hash above, the place below: the minimum is the leftmost piece with the smallest hash.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(pieces, dtype=np.uint64)
    window, span = length - piece + 1, 1
    while 2 * span <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < window:
        least = np.minimum(least[:len(least) - (window - span)], least[window - span:])
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    valid = valid[:len(chosen)]
    changes = valid.copy()
    changes[1:] &= ~valid[:-1] | (chosen[1:] != chosen[:-1])
    starts = np.flatnonzero(changes)
    strings = np.diff(np.concatenate(([0], np.cumsum(valid)))[np.append(starts, len(valid))])
    text = np.searchsorted(bounds, starts, side="right") - 1
    return (text, starts - bounds[text], strings, mix(hashes[chosen[starts]]),
            rolling.hashes(starts, starts + strings - 1 + length))


def text_stretches(texts: pa.Array, length: int):
    """``find_stretches`` over a column of texts, in bounded blocks."""
    for first, data, bounds in text_blocks(texts, BLOCK):
        if len(data) <= 2 * BLOCK:
            text, *rest = find_stretches(data, bounds, length)
            yield first + text, *rest
            continue
        for at in range(0, len(data) - length + 1, BLOCK):  # one long text; each string begins in one part
            part = data[at:at + BLOCK + length - 1]
            text, start, *rest = find_stretches(part, np.array([0, len(part)]), length)
            yield first + text, at + start, *rest


class SuffixLevels:
    """Strings seen so far, as sorted arrays whose sizes grow geometrically.

    Suffixes are sorted by a hash of their first bytes rather than by the bytes
    themselves: any fixed order brings equal strings together. A second hash
    confirms a match.
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def seen_before(self, keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
        """Whether each string of a batch, in corpus order, occurs earlier; adds the batch to the levels."""
        order = np.argsort(keys, kind="stable")
        sorted_keys, sorted_checks = keys[order], checks[order]
        seen = np.zeros(len(keys), bool)
        seen[1:] = (sorted_keys[1:] == sorted_keys[:-1]) & (sorted_checks[1:] == sorted_checks[:-1])
        fresh = ~seen
        for level, level_checks in self.levels:
            at = np.minimum(np.searchsorted(level, sorted_keys), len(level) - 1)
            seen |= (level[at] == sorted_keys) & (level_checks[at] == sorted_checks)
        fresh &= ~seen
        if fresh.any():
            self.levels.append((sorted_keys[fresh], sorted_checks[fresh]))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            small, large = self.levels.pop(), self.levels.pop()
            merged = np.concatenate((large[0], small[0]))
            by_key = np.argsort(merged, kind="stable")
            self.levels.append((merged[by_key], np.concatenate((large[1], small[1]))[by_key]))
        result = np.empty(len(keys), bool)
        result[order] = seen
        return result


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def meeting_groups(first: np.ndarray, piece: np.ndarray, place: np.ndarray, groups: int) -> np.ndarray:
    """The group of each stretch: by its piece if it is the first of its content, else any, spread by ``place``."""
    return np.where(first, piece % np.uint64(groups), mix(place.view(np.uint64)) % np.uint64(groups)).astype(np.int64)


STRETCH = "id long, text_hash int, start int, strings int, piece int"


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it: repeated rows of a table are one document."""
    changes = np.ones(len(columns[0]), bool)
    changes[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return changes


def repeated_stretches(docs: DataFrame, length: int, size: int) -> DataFrame:
    """Stretches that may hold repeated strings; ``docs`` has id, text_hash and text, ``size`` bytes in all.

    ``piece`` is null where an equal stretch is known to come earlier. Of equal
    stretches in a batch of documents only the first is compared with the rest
    of the corpus, so that a passage found everywhere doesn't overload the task
    that handles its piece.
    """
    groups = size // GROUP + 1

    def sieve(batches):
        for batch in batches:
            found = list(text_stretches(batch["text"], length))
            if not found:
                continue
            text, start, strings, piece, content = (np.concatenate(c) for c in zip(*found))
            ids, hashes = (batch[c].to_numpy()[text] for c in ("id", "text_hash"))
            order = np.lexsort((start, hashes, ids))
            order = order[_changes(ids[order], hashes[order], start[order])]
            ids, hashes, start, strings, piece, content = (
                c[order] for c in (ids, hashes, start, strings, piece, content))
            first = np.zeros(len(order), bool)
            first[np.unique(content, return_index=True)[1]] = True
            group = meeting_groups(first, piece, ids + hashes + start // BLOCK, groups)
            order = np.lexsort((first, group))
            key = (2 * group + first)[order]
            edges = np.append(np.flatnonzero(np.diff(key, prepend=-1)), len(key))
            heads = key[edges[:-1]]
            columns = ids, hashes, start, strings, (piece >> np.uint64(32)).astype(np.uint32).view(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(c[order], t))
                     for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([pa.array(heads // 2, pa.int32()), pa.array(heads % 2 == 1), *lists],
                                             ["group", "first", "id", "text_hash", "start", "strings", "piece"])

    def compare(table: pa.Table) -> pa.Table:
        names = ["id", "text_hash", "start", "strings", "piece"]
        known, first = (table.filter(table["first"] if x else pc.invert(table["first"])) for x in (0, 1))
        columns = [pc.list_flatten(first[c]).to_numpy() for c in names]
        _, number, count = np.unique(columns[-1], return_inverse=True, return_counts=True)
        columns = [c[count[number] > 1] for c in columns]
        order = np.lexsort(columns[2::-1])
        order = order[_changes(*(c[order] for c in columns[:3]))]
        known = [pc.list_flatten(known[c]).combine_chunks() for c in names]
        known[-1] = pa.nulls(len(known[0]), pa.int32())
        return pa.concat_tables([pa.table(known, names), pa.table([c[order] for c in columns], names)])

    lists = "group int, first boolean, id array<long>, text_hash array<int>, start array<int>, strings array<int>, piece array<int>"
    return stored(docs.mapInArrow(sieve, lists).groupBy("group").applyInArrow(compare, STRETCH), "stretches")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Per text with repeated strings: id, text_hash and spans, a list of first and past-the-last bytes, which may overlap."""
    size = text_bytes(docs)
    stretches = repeated_stretches(docs, length, size)
    known = stretches.where("piece IS NULL").selectExpr("id", "text_hash", "start", f"start + strings - 1 + {length} AS end")
    open_ = (stretches.where("piece IS NOT NULL").groupBy("id", "text_hash")
             .agg(F.collect_list(F.struct("start", "strings", "piece")).alias("stretches")))

    def cut(batches):
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                rows = []
                for doc, text_hash, text, found in zip(*(part[c].to_pylist() for c in ("id", "text_hash", "text", "stretches"))):
                    raw = text.encode()
                    rows += [(doc, text_hash, x["start"], x["piece"], raw[x["start"]:x["start"] + x["strings"] - 1 + length])
                             for x in found]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()))],
                    ["id", "text_hash", "start", "piece", "bytes"])

    def scan(batches):
        levels = SuffixLevels()
        for batch in batches:
            raw = batch["bytes"].to_pylist()
            if not raw:
                continue
            data = np.frombuffer(b"".join(raw), np.uint8)
            sizes = np.array([len(x) for x in raw])
            strings = sizes - length + 1
            row = np.repeat(np.arange(len(raw)), strings)
            place = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
            at = np.repeat(np.cumsum(sizes) - sizes, strings) + place
            keys, checks = (Rolling(data, v).hashes(at, at + length) for v in _BYTES)
            seen = levels.seen_before(keys, checks)
            begins, ends = seen.copy(), seen.copy()
            begins[1:] &= ~(seen[:-1] & (row[1:] == row[:-1]))
            ends[:-1] &= ~(seen[1:] & (row[1:] == row[:-1]))
            start = batch["start"].to_numpy()
            picked = row[begins]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(picked)), batch["text_hash"].take(pa.array(picked)),
                 pa.array((start[picked] + place[begins]).astype(np.int32)),
                 pa.array((start[picked] + place[ends] + length).astype(np.int32))], ["id", "text_hash", "start", "end"])

    found = (docs.join(open_, ["id", "text_hash"])
             .mapInArrow(cut, "id long, text_hash int, start int, piece int, bytes binary")
             .repartition(size // SCAN + 1, "piece").sortWithinPartitions("id", "text_hash", "start")
             .mapInArrow(scan, "id long, text_hash int, start int, end int"))
    return known.unionAll(found).groupBy("id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def kept_bytes(raw: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """What is left of ``raw`` without ``spans``, and the number of separate gaps."""
    kept, at, gaps = [], 0, 0
    for start, end in sorted((x["start"], x["end"]) for x in spans or ()):
        if start > at or not gaps:
            kept.append(raw[at:start])
            gaps += 1
        at = max(at, end)
    return b"".join((*kept, raw[at:])), gaps


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds what names a row: its id and a hash of its text, neither ever null."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumns({"id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
                             "text_hash": F.hash(text), "text": text})


def repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """What removing repeated passages leaves of each text of ``docs`` (doc_id, text).

    A byte goes if a string of ``length`` bytes that covers it also starts
    earlier: in a document with a smaller doc_id, or before it in the same one.
    Strings never cross documents and are judged on the input. Returns doc_id,
    n_bytes, n_removed, n_spans (separate gaps) and kept_sha256. Null counts as
    empty; rows without an id come before all others. Rows with equal id and
    text are one document.
    """
    keyed = _keyed(docs.select("doc_id", "text")).select("id", "text_hash", "text")

    def measure(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                raw = text.as_py().encode()
                kept, gaps = kept_bytes(raw, spans.as_py())
                rows.append((len(raw), len(raw) - len(kept), gaps, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.string(),)))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return (keyed.join(repeated_spans(keyed, length), ["id", "text_hash"], "left")
            .mapInArrow(measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


@any_columns
def drop_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with ``repeated_bytes`` cut from its texts; all rows and columns stay.

    A character that is only partly repeated goes as a whole. ``n_chars``, if
    there, is counted anew. Texts without repeats stay as they are, null too.
    """
    keyed = _keyed(docs.select("doc_id", "text")).select("id", "text_hash", "text")
    spans = repeated_spans(keyed, length).withColumnsRenamed({"id": "_id", "text_hash": "_hash", "spans": "_spans"})

    names = docs.columns

    def cut(batches):
        for batch in batches:
            texts = [raw if not spans else kept_bytes(raw.encode(), spans)[0].decode(errors="ignore")
                     for raw, spans in zip(batch["text"].to_pylist(), batch["_spans"].to_pylist())]
            columns = [pa.array(texts, pa.string()) if c == "text" else batch[c] for c in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    key = (F.coalesce(docs.doc_id.cast("long"), F.lit(NO_ID)) == F.col("_id")) & (
        F.hash(F.coalesce(docs.text, F.lit(""))) == F.col("_hash"))
    left = docs.join(spans, key, "left").drop("_id", "_hash").mapInArrow(cut, docs.schema)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left
