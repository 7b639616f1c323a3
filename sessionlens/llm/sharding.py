"""Shards of nearly equal size by a minimax contiguous partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.storage import stored

#: Equal texts share an atom, and an atom is never split. There are at most so many, whatever the input's size.
ATOMS = 1 << 14
#: Cells that number a shard's rows independently of each other.
CELLS = 1 << 10

#: Shards needed by atoms ``a`` (descending sizes) when each holds at most ``limit`` bytes.
_NEEDED = """
    aggregate(a, struct(1L AS shards, 0L AS fill),
        (s, x) -> if(s.fill + x.size <= {limit}, struct(s.shards AS shards, s.fill + x.size AS fill),
                     struct(s.shards + 1 AS shards, x.size AS fill)),
        s -> s.shards)"""

#: Halves the range of capacities until one is left: the smallest that needs no more than ``k`` shards.
_CAPACITY = f"""
    aggregate(sequence(1, 62),
        struct(greatest(a[0].size, total div k) AS low, a[0].size + total div k + 1 AS high),
        (r, i) -> if(r.low >= r.high, r,
                     if({_NEEDED.format(limit="((r.low + r.high) div 2)")} <= k,
                        struct(r.low AS low, (r.low + r.high) div 2 AS high),
                        struct((r.low + r.high) div 2 + 1 AS low, r.high AS high))),
        r -> r.high)"""

#: Positions in ``a`` at which a new shard begins when each is filled up to ``capacity``.
_CUTS = """
    aggregate(a, struct(0 AS at, 0L AS fill, CAST(array() AS array<int>) AS cuts),
        (s, x) -> if(s.fill + x.size <= capacity, struct(s.at + 1 AS at, s.fill + x.size AS fill, s.cuts AS cuts),
                     struct(s.at + 1 AS at, x.size AS fill, array_append(s.cuts, s.at) AS cuts)),
        s -> s.cuts)"""

#: Leading atoms that exceed an equal share of what is left and so get a shard each.
_LARGE = """
    aggregate(slice(atoms, 1, {shards} - 1), struct(0 AS n, total AS rest, true AS more),
        (s, x) -> if(s.more AND x.size * ({shards} - s.n) > s.rest,
                     struct(s.n + 1 AS n, s.rest - x.size AS rest, true AS more),
                     struct(s.n AS n, s.rest AS rest, false AS more)),
        s -> struct(s.n AS n, s.rest AS rest))"""


def _once(sql: str) -> Column:
    """``sql`` as a generated column: a plain one would be inlined in later lambdas and computed at each step."""
    return F.explode(F.array(F.expr(sql)))


def partition_atoms(sizes: DataFrame, shards: int) -> DataFrame:
    """Assigns atoms (atom, size) to shards so that the fullest shard is as small as possible.

    The atoms are lined up by descending size and cut into contiguous runs.
    Atoms larger than an equal share get a shard each; a binary search then
    finds the smallest capacity that suffices for the rest. ``sizes`` has at
    most ``ATOMS`` rows, which are gathered into one.
    """
    row = (sizes.agg(F.sort_array(F.collect_list(F.struct("size", "atom")), asc=False).alias("atoms"),
                     F.sum("size").alias("total"))
           .where("total IS NOT NULL")
           .select("atoms", _once(_LARGE.format(shards=shards)).alias("large"), "total"))
    row = row.select("atoms", "large.n", F.col("large.rest").alias("total"), F.expr(f"{shards} - large.n").alias("k"),
                     _once("slice(atoms, large.n + 1, size(atoms))").alias("a"))
    row = row.select("atoms", "n", "a", _once(f"if(size(a) = 0, 0L, {_CAPACITY})").alias("capacity"))
    row = row.select("atoms", "n", _once(_CUTS).alias("cuts"))
    return (row.select("n", "cuts", F.posexplode("atoms").alias("at", "x"))
            .selectExpr("x.atom AS atom", "CAST(if(at < n, at, n + size(filter(cuts, c -> c <= at - n))) AS int) AS shard"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deals all rows of ``docs`` (doc_id, text) into ``shards`` shards of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    (``bytes``: sizes are near equal), shard, slot (place in the shard, gapless
    from 0) and grown_shard (null: the law says nothing of another number of
    shards). Equal texts share a shard; null counts as empty. Null or repeated
    doc_ids are dealt like others; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.pmod(F.xxhash64(text), F.lit(ATOMS)).cast("int").alias("atom")), "sizes")
    atoms = partition_atoms(rows.groupBy("atom").agg(F.sum("size").alias("size")), shards)
    # At most ATOMS rows of two numbers, so the broadcast stays below 1 MB at any scale.
    dealt = (rows.join(F.broadcast(atoms), "atom")
             .withColumn("_cell", F.pmod(F.xxhash64("doc_id"), F.lit(CELLS))))
    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "_cell").count()
              .select("shard", "_cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    in_cell = Window.partitionBy("shard", "_cell").orderBy("doc_id", "text_crc32")
    return (dealt.withColumn("_slot", F.row_number().over(in_cell) - 1)
            .join(F.broadcast(starts), ["shard", "_cell"])  # at most shards x CELLS rows
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("_before") + F.col("_slot")).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
