"""Exact deduplication against an index of all texts seen before.

The index is a minimal perfect hash over the distinct digests of earlier
documents: every digest has a slot of its own, and no slot is empty. A slot
holds the full digest and which document to keep, so a lookup compares all 32
bytes and never mistakes a new text for an old one. The index is cut into
blocks by digest; new digests meet their block, and those without a slot form
groups among themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.columns import any_columns
from sessionlens.llm.storage import stored

#: Digests in a block of the index, on average.
BLOCK_DIGESTS = 50_000
DIGEST_BYTES = 32

INDEX = "block long, levels array<binary>, digests binary, keep_ids array<bigint>, sizes array<bigint>"
GROUPS = "digest binary, keep_id long, group_size long"


class PerfectHash:
    """Minimal perfect hash of distinct digests: level by level, a digest alone at its position takes it."""

    def __init__(self, levels: list[bytes]):
        self.levels = [np.unpackbits(np.frombuffer(x, np.uint8)).astype(bool) for x in levels]

    @staticmethod
    def positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        """Where ``digests``, rows of four 64-bit numbers, stand in a level of ``size`` bits."""
        mixed = (digests[:, 0] + np.uint64(2 * level + 1) * digests[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ mixed >> np.uint64(31)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        """The hash of ``digests``, which must be distinct."""
        levels = []
        while len(digests):
            size = -(-2 * len(digests) // 8) * 8
            at = cls.positions(digests, len(levels), size)
            taken = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(taken).tobytes())
            digests = digests[~taken[at]]
        return cls(levels)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Slots of ``digests``: right for members, any slot or -1 for others."""
        found = np.full(len(digests), -1)
        before = 0
        for level, bits in enumerate(self.levels):
            at = self.positions(digests, level, len(bits))
            rank = np.cumsum(bits) - 1 + before
            found = np.where((found < 0) & bits[at], rank[at], found)
            before += int(bits.sum())
        return found


def _numbers(digests: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, DIGEST_BYTES // 8)


def build_index(groups: DataFrame, blocks: int) -> DataFrame:
    """Index blocks over the distinct digests of ``groups`` (digest, keep_id, group_size)."""
    def build(table: pa.Table) -> pa.Table:
        digests = _numbers(table["digest"])
        perfect = PerfectHash.build(digests)
        order = np.argsort(perfect.slots(digests))
        return pa.Table.from_pydict({
            "block": table["block"][:1], "levels": [[np.packbits(x).tobytes() for x in perfect.levels]],
            "digests": [digests[order].tobytes()], "keep_ids": [table["keep_id"].take(order).to_pylist()],
            "sizes": [table["group_size"].take(order).to_pylist()]},
            pa.schema([("block", pa.int64()), ("levels", pa.list_(pa.binary())), ("digests", pa.binary()),
                       ("keep_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))]))

    return groups.withColumn("block", _block(blocks)).groupBy("block").applyInArrow(build, INDEX)


def merge_groups(index: DataFrame, groups: DataFrame, blocks: int) -> DataFrame:
    """Looks up new ``groups`` in the index and returns the groups of both: digest, keep_id, group_size.

    A digest with a slot joins the group there, and the larger doc_id stays.
    """
    def merge(old: pa.Table, new: pa.Table) -> pa.Table:
        schema = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])
        new = new.select(schema.names).cast(schema)
        if not old.num_rows:
            return new
        slots = old.to_pylist()[0]
        digests = np.frombuffer(slots["digests"], "<u8").reshape(-1, DIGEST_BYTES // 8)
        ids, sizes = pa.array(slots["keep_ids"], pa.int64()), np.array(slots["sizes"], np.int64)
        if new.num_rows:
            wanted = _numbers(new["digest"])
            at = PerfectHash(slots["levels"]).slots(wanted)
            member = (at >= 0) & (digests[at] == wanted).all(axis=1)
            rival = np.full(len(digests), -1)
            rival[at[member]] = np.flatnonzero(member)
            ids = pc.max_element_wise(ids, new["keep_id"].combine_chunks().take(pa.array(rival, mask=rival < 0)))
            sizes[at[member]] += new["group_size"].to_numpy()[member]
            new = new.filter(pa.array(~member))
        raw = slots["digests"]
        known = [raw[i:i + DIGEST_BYTES] for i in range(0, len(raw), DIGEST_BYTES)]
        return pa.concat_tables([new, pa.Table.from_arrays(
            [pa.array(known, pa.binary()), ids, pa.array(sizes)], schema=schema)])

    return (index.groupBy("block").cogroup(groups.withColumn("block", _block(blocks)).groupBy("block"))
            .applyInArrow(merge, GROUPS))


def _block(blocks: int):
    return F.pmod(F.xxhash64("digest"), F.lit(blocks)).cast("long")


def group_equal_texts(docs: DataFrame, history: DataFrame) -> DataFrame:
    """For every row of ``history`` and ``docs`` (doc_id, text), the document that stays of all with its text.

    ``history`` is indexed and ``docs`` is looked up in it; either may be
    empty. Returns doc_id, keep_id (the largest doc_id with the text),
    group_size, kept and text_sha256. Texts are equal when their bytes are;
    null counts as empty. Rows that share a doc_id and a text are kept or
    dropped together. A row without a doc_id loses to any that has one; in a
    group that has none, keep_id is null and all rows are kept.
    """
    def digests(table: DataFrame, old: bool) -> DataFrame:
        return table.select(F.col("doc_id").cast("long"), F.lit(old).alias("old"),
                            F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"))

    rows = stored(digests(history, True).unionAll(digests(docs, False)), "digests")
    blocks = rows.count() // BLOCK_DIGESTS + 1

    def groups(old: bool) -> DataFrame:
        return (rows.where(F.col("old") == old).groupBy("digest")
                .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))

    merged = merge_groups(build_index(groups(True), blocks), groups(False), blocks)
    return (rows.join(merged, "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def halves(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` as two loads, earlier and later doc_ids; together they hold every row."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    later = F.coalesce(F.col("doc_id") > ((low or 0) + (high or 0)) // 2, F.lit(True))
    return docs.where(~later), docs.where(later)


def text_digest() -> Column:
    """SHA-256 of the column ``text`` in hexadecimal; null counts as empty."""
    return F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)


@any_columns
def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, one with the largest doc_id; all columns stay.

    Other texts under the same doc_id are not touched, and rows without a
    doc_id are dropped like others.
    """
    earlier, later = halves(docs.select("doc_id", "text"))
    copies = stored(group_equal_texts(later, earlier).where("group_size > 1")
                    .groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha256"))
                    .agg(F.first("kept").alias("_kept"), F.count("*").alias("_rows")), "copies")
    keyed = docs.withColumn("_digest", text_digest())
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_sha256"))
    left = keyed.join(copies.where("NOT _kept OR _rows > 1"), same, "left_anti")
    repeated = copies.where("_kept AND _rows > 1")
    if not repeated.isEmpty():
        left = left.unionAll(keyed.join(repeated, same, "left_semi").dropDuplicates(["_digest"]))
    return left.select(docs.columns)
