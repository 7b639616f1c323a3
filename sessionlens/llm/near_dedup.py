"""Near-duplicate documents by MinHash bands and odd sketches.

Texts become sets of word sequences. Sets that share a MinHash band are
candidates. An odd sketch, the parity of hashed MinHash samples in a short
bitmap, rules out most false candidates by counting the bits in which two
sketches differ. The rest are compared on their full sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.columns import any_columns
from sessionlens.llm.components import connected_components
from sessionlens.llm.exact_dedup import text_digest
from sessionlens.llm.storage import stored
from sessionlens.llm.words import mix, shingle_sets, text_blocks

#: MinHash bands and samples in each: sets 80 % alike share no band once in 17,000 times, 85 % alike once in 3 million.
BANDS, ROWS = 32, 6
#: An odd sketch folds one sample of each of 2^12 ranges of hashes into this many bits: nearly all of a short text's set.
SKETCH_BITS, RANGE_BITS = 1024, 12

_ODD = np.random.default_rng(4).integers(1, 1 << 32, (2, BANDS * ROWS), dtype=np.uint64).astype(np.uint32) | np.uint32(1)

SKETCHES = "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<bigint>, odd array<bigint>"


def sketch(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For non-empty sets, one after the other: two digests of each set, its band keys and its odd sketch."""
    starts = np.cumsum(sizes) - sizes
    digests = np.stack([np.add.reduceat(mix(shingles + np.uint64(i)), starts) for i in (1, 2)], axis=1)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    samples = np.stack([np.minimum.reduceat(short * a + b, starts) for a, b in _ODD.T], axis=1).astype(np.uint64)
    numbered = mix(samples + (np.arange(BANDS * ROWS, dtype=np.uint64) << np.uint64(32)))
    keys = mix(numbered.reshape(-1, BANDS, ROWS).sum(axis=2, dtype=np.uint64))
    sets, ranges = np.repeat(np.arange(len(sizes)), sizes), shingles >> np.uint64(64 - RANGE_BITS)
    least = np.ones(len(shingles), bool)  # sets ascend, so the first hash of each range is its minimum
    least[1:] = (ranges[1:] != ranges[:-1]) | (sets[1:] != sets[:-1])
    bit = (mix(shingles[least]) % np.uint64(SKETCH_BITS)).astype(np.int64) + sets[least] * SKETCH_BITS
    parity = np.bincount(bit, minlength=len(sizes) * SKETCH_BITS) & 1
    odd = np.packbits(parity.astype(np.uint8).reshape(len(sizes), SKETCH_BITS), axis=1)
    return digests.view(np.int64), keys.view(np.int64), odd.view(np.int64)


def most_differing_bits(size: Column, percent: int) -> Column:
    """Bits in which sketches of two sets ``percent`` alike, the larger of ``size``, differ at most but for one pair in millions."""
    ranges, apart = 1 << RANGE_BITS, 1 - percent / 100
    union = 2 * size / (2 - apart)
    filled = ranges * (1 - F.exp(-union / ranges))
    also = 1 - F.exp(-size / ranges)  # how often both sets have a sample where they differ
    spread = filled * apart * ((1 - apart) * (1 - filled / union) * (1 + also) ** 2 + also * (1 - also))
    samples = filled * apart * (1 + also) + 5 * F.sqrt(spread) + 1
    bits = SKETCH_BITS / 2 * (1 - F.exp(samples * math.log(1 - 2 / SKETCH_BITS)))
    return F.ceil(F.least(samples, bits + 3 * F.sqrt(bits)))


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """Set size, digests, band keys and odd sketch of every text; texts without words have no bands."""
    def run(batches):
        for batch in batches:
            for first, data, bounds in text_blocks(batch["text"]):
                shingles, sizes = shingle_sets(data, bounds, words)
                some = sizes > 0
                n = len(sizes)
                digests, keys, odd = np.zeros((n, 2), np.int64), np.zeros((0, BANDS), np.int64), np.zeros((n, SKETCH_BITS // 64), np.int64)
                if some.any():
                    digests[some], keys, odd[some] = sketch(shingles, sizes[some])
                bands = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(some) * BANDS)), pa.int32()), pa.array(keys.ravel()))
                odds = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * odd.shape[1], pa.int32()), pa.array(odd.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, n), pa.array(sizes), pa.array(digests[:, 0]), pa.array(digests[:, 1]), bands, odds],
                    ["doc_id", "n_shingles", "set_1", "set_2", "bands", "odd"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SKETCHES)


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and shingles, the text's whole set."""
    def run(batches):
        for batch in batches:
            for first, data, bounds in text_blocks(batch["text"]):
                shingles, sizes = shingle_sets(data, bounds, words)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()),
                                                 pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(sizes)), lists],
                                                 ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, shingles array<bigint>")


def likely(percent: int) -> Column:
    """Whether sizes (n_a, n_b) and odd sketches (odd_a, odd_b) leave it open that two sets are ``percent`` alike."""
    differing = sum((F.bit_count(F.col("odd_a")[i].bitwiseXOR(F.col("odd_b")[i])) for i in range(1, SKETCH_BITS // 64)),
                    F.bit_count(F.col("odd_a")[0].bitwiseXOR(F.col("odd_b")[0])))
    return ((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            & (differing <= F.greatest("most_a", "most_b")))


def confirm(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are at least ``percent`` alike."""
    pairs = stored(pairs.distinct(), "candidates")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(full_sets(docs.join(ids, "doc_id", "left_semi"), words), "sets")
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .withColumn("common", F.size(F.array_intersect("set_a", "set_b"))))
    union = F.size("set_a") + F.size("set_b") - F.col("common")
    return both.where(100 * F.col("common") >= percent * union).select("a", "b")


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of ``words``-word sequences are at least ``percent`` alike, directly or by steps.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable)
    and kept (whether that is the document itself). Words are runs of bytes
    other than ASCII white space, A-Z lowered. Texts with fewer words count as
    one sequence; those without words link with nothing. doc_ids are taken to
    be unique; rows without one are returned, linked with nothing and kept.

    Documents with equal sets are one node. In each band bucket all nodes are
    compared first with a leader, the one that meets most others over all its
    buckets: of a family of edited copies, that is one near the original. Only
    nodes that this leaves outside its component are then compared with the
    others in the bucket, so a large group of copies costs one comparison a
    member and no link is lost. A pair that shares several buckets is taken
    from the smallest one only.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(sketch_documents(docs, words), "sketches")
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = usable.groupBy("set_1", "set_2", "n_shingles").agg(F.min("doc_id").alias("node"))
    nodes = usable.join(classes.select("node"), usable.doc_id == F.col("node"), "left_semi")

    postings = nodes.select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket"))
    shared = postings.groupBy("bucket").agg((F.count("*") - 1).alias("others")).where("others > 0")
    postings = stored(postings.join(shared, "bucket"), "shared-buckets")
    met = postings.groupBy("node").agg(F.sum("others").alias("met"))
    leaders = postings.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("leader"))
    postings = stored(postings.join(leaders, "bucket").select("bucket", "node", "leader"), "buckets")
    traits = nodes.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "odd", "bands",
                          most_differing_bits(F.col("n_shingles"), percent).alias("most"))

    def with_traits(table: DataFrame, key: str) -> DataFrame:
        return table.join(traits.select(F.col("node").alias(key), *(F.col(c).alias(f"{c}_{key}") for c in ("n", "odd", "most", "bands"))), key)

    pairs = (postings.where("node != leader")
             .select(F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")).distinct())
    links = stored(confirm(with_traits(with_traits(pairs, "a"), "b").where(likely(percent)).select("a", "b"),
                           docs, words, percent), "near-links")

    found = connected_components(links)
    member = stored(postings.join(found, "node", "left")
                    .join(found.select(F.col("node").alias("leader"), F.col("component_id").alias("first")), "leader", "left")
                    .select("bucket", "node", F.coalesce("component_id", "node").alias("part"),
                            F.coalesce("first", "leader").alias("first")), "bucket-parts")
    outside = member.where("part != first").select("bucket", F.col("node").alias("a"), F.col("part").alias("part_a"))
    others = (member.join(outside.select("bucket").distinct(), "bucket", "left_semi")
              .select("bucket", F.col("node").alias("b"), F.col("part").alias("part_b"), F.col("first")))
    missed = (with_traits(outside, "a").join(with_traits(others, "b"), "bucket")
              .where(F.col("part_a") != F.col("part_b")).where(likely(percent))
              .where((F.col("part_b") == F.col("first")) | (F.col("a") < F.col("b")))
              .where(F.array_min(F.array_intersect("bands_a", "bands_b")) == F.col("bucket")).select("a", "b"))
    links = links.unionAll(confirm(missed, docs, words, percent))

    found = connected_components(links)
    groups = (classes.join(found, "node", "left")
              .select("set_1", "set_2", "n_shingles", F.coalesce("component_id", "node").alias("component_id")))
    linked = usable.select("doc_id", "set_1", "set_2", "n_shingles").join(groups, ["set_1", "set_2", "n_shingles"])
    alone = sketches.where("n_shingles = 0 OR doc_id IS NULL")
    return (linked.select("doc_id", "n_shingles", "component_id")
            .unionAll(alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def numbered_rows(docs: DataFrame) -> DataFrame:
    """One row for each doc_id and text of ``docs``, with a ``_number`` that ascends with doc_id; null comes last."""
    keyed = docs.withColumn("_digest", text_digest()).dropDuplicates(["doc_id", "_digest"])
    numbers = stored(docs.select(F.col("doc_id").alias("_id"), text_digest().alias("_sha256")).distinct()
                     .orderBy(F.asc_nulls_last("_id"), "_sha256")
                     .withColumn("_number", F.monotonically_increasing_id()), "row-numbers")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_sha256"))
    return stored(keyed.join(numbers, same).select(*docs.columns, "_number"), "numbered-rows")


@any_columns
def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest doc_id; all columns stay.

    Where doc_ids repeat or are missing, each text under an id is a document of its own.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        dropped = group_near_duplicates(docs, words, percent).where("NOT kept").select("doc_id")
        return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    rows = numbered_rows(docs)
    groups = group_near_duplicates(rows.select(F.col("_number").alias("doc_id"), "text"), words, percent)
    dropped = groups.where("NOT kept").select(F.col("doc_id").alias("_number"))
    return rows.join(dropped, "_number", "left_anti").select(docs.columns)
