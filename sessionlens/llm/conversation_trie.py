"""The trie of conversation prefixes, with subtree totals by the Euler-tour technique.

Conversations that begin alike share the nodes of their common turns, so the
trie shows what a prefix cache could save. Totals over subtrees need no walk
down the trie:

1. Nodes without a fork between them form a *run*. Each run has an arc that
   enters it and one that leaves it; its successor follows from the run's
   first child, next sibling or parent. The arcs form one list, the tour.
2. The list is ranked: arcs jump along it to the next of a random selection,
   the selected ones are ranked in the same way, and so on until a list fits a
   task. Ranks give every node's enter and exit arcs their positions.
3. A subtree's total is the difference of two prefix sums over the positions.

No step gathers a conversation, the children of a node or the tour in one task:
sums along an order are taken in blocks, then over the blocks' totals.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.storage import stored

#: Turns, siblings or arcs that one window may hold.
BLOCK = 1 << 14
#: One in so many arcs is selected; a list of at most SHORT arcs is ranked in one task.
SPACING, SHORT = 16, 1 << 14


def running_totals(rows: DataFrame, key: list[str], block: str, order: list, totals: dict[str, Column]) -> DataFrame:
    """Adds sums of ``totals`` over each row and those before it of its ``key``.

    Rows are ordered by ``block``, then ``order``. Only blocks are sorted as a
    whole, so a key may hold any number of rows.
    """
    group = [*key, block]
    inside = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = (Window.partitionBy(*key) if key else Window.partitionBy(F.lit(0))).orderBy(
        F.asc_nulls_first(block)).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*group).agg(*[F.sum(c).alias(n) for n, c in totals.items()])
    before = sums.select(*[F.col(c).alias(f"_{c}") for c in group],
                         *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in totals])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    return (rows.withColumns({n: F.sum(c).over(inside) for n, c in totals.items()})
            .join(before, same).withColumns({n: F.col(n) + F.col(f"_{n}") for n in totals})
            .drop(*before.columns))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's prefixes: conv_id, depth, node, parent, words of the last turn, last (whether it is the whole).

    ``node`` and ``parent`` identify a sequence of turns by 128 bits: the sums
    of four parts of a hash over each turn and its place.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text))
    said = stored(turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), content.alias("content"),
        F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long").alias("words"))
        .withColumn("block", F.floor(F.col("turn") / BLOCK)), "turns")
    order = [F.asc_nulls_first("turn"), "content"]
    placed = running_totals(said, ["conv_id"], "block", order, {"depth": F.lit(1).cast("long")})
    place = F.md5(F.concat_ws(":", F.col("depth").cast("string"), "content"))
    placed = stored(placed.select("conv_id", "depth", "words", place.alias("place"))
                    .withColumn("block", F.floor(F.col("depth") / BLOCK)), "turns")
    parts = {f"p{i}": F.conv(F.substring("place", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)}
    summed = running_totals(placed, ["conv_id"], "block", ["depth"], parts)
    node = F.struct("depth", *parts)
    parent = F.struct((F.col("depth") - 1).alias("depth"), *[(F.col(n) - c).alias(n) for n, c in parts.items()])
    last = F.col("depth") == F.col("n")
    lengths = placed.groupBy("conv_id").agg(F.max("depth").alias("n"))
    deeper = (summed.join(lengths.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")))
              .select("conv_id", "depth", node.alias("node"), parent.alias("parent"), "words", last.alias("last")))
    ids = lengths if conversations is None else lengths.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    top = F.struct(*[F.lit(0).cast("long").alias(c) for c in ("depth", *parts)])
    roots = ids.groupBy("conv_id").agg(F.max("n").alias("n")).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), top.alias("node"), F.lit(None).cast(deeper.schema["parent"].dataType).alias("parent"),
        F.lit(0).cast("long").alias("words"), F.col("n").isNull().alias("last"))
    return deeper.unionAll(roots)


def id_digests(rows: DataFrame) -> DataFrame:
    """For each ``node`` of ``rows``, the SHA-256 of its conv_ids, ascending and joined by commas, read one after the other."""
    node = rows.schema["node"].dataType.simpleString()

    def digest(batches):
        key = text = None
        for batch in batches:
            keys = batch["node"].to_pylist()
            nodes, digests = [], []
            for now, conv_id in zip(keys, batch["conv_id"].to_pylist()):
                if now != key:
                    if key:
                        nodes.append(key)
                        digests.append(text.hexdigest())
                    key, text = now, hashlib.sha256(b"" if conv_id is None else b"%d" % conv_id)
                else:
                    text.update(b",%d" % conv_id)
            node_type = batch.schema.field("node").type
            yield pa.RecordBatch.from_arrays([pa.array(nodes, node_type), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([key], node_type), pa.array([text.hexdigest()])], ["node", "ends_sha256"])

    return (rows.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(digest, f"node {node}, ends_sha256 string"))


def rank_list(links: DataFrame, short: int = SHORT) -> DataFrame:
    """How much lies before each element of a linked list; ``links`` has id, next (null at the end) and size.

    Returns id and position, the sum of the sizes from the list's beginning up
    to the element.
    """
    total, level, levels = links.agg(F.sum("size")).first()[0], 0, []

    def chosen(c: str) -> Column:
        return F.pmod(F.xxhash64(c, F.lit(level)), F.lit(SPACING)) == 0

    while links.count() > short:
        # All jump on until the next chosen element; then the chosen ones form a shorter list.
        while links.where(F.col("next").isNotNull() & ~chosen("next")).limit(1).count():
            over = links.where(~chosen("id")).select(
                F.col("id").alias("next"), F.col("next").alias("_next"), F.col("size").alias("_size"))
            links = stored(links.join(over, "next", "left").select(
                "id", F.when(F.col("_size").isNull(), F.col("next")).otherwise(F.col("_next")).alias("next"),
                (F.col("size") + F.coalesce("_size", F.lit(0))).alias("size")), "jumps")
        levels.append(links)
        links = links.where(chosen("id"))
        level += 1

    def rank(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        ids = table["id"].to_numpy()
        order = np.argsort(ids)
        following = table["next"].fill_null(-1).to_numpy()
        place = np.append(order, len(ids))[np.searchsorted(ids, following, sorter=order)]
        at = np.append(np.where(following < 0, len(ids), place), len(ids))
        left = np.append(table["size"].to_numpy(), 0)
        while (at != len(ids)).any():
            left, at = left + left[at], at[at]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(left[:-1])], ["id", "left"])

    ranked = links.coalesce(1).mapInArrow(rank, "id long, left long")
    for jumps in reversed(levels):
        ends = ranked.select(F.col("id").alias("next"), F.col("left").alias("_left"))
        ranked = jumps.join(ends, "next", "left").select("id", (F.col("size") + F.coalesce("_left", F.lit(0))).alias("left"))
    return ranked.select("id", (F.lit(total) - F.col("left")).alias("position"))


def _runs(nodes: DataFrame) -> DataFrame:
    """Nodes without a fork or an end between them: run, conv_id, n_convs, top, bottom and the node above (up_conv, up_depth).

    Nodes with the same smallest and the same number of members have the same
    members, so they follow each other.
    """
    runs = nodes.groupBy("conv_id", "n_convs").agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.min_by("parent", "depth").alias("parent"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("up_conv"), F.col("depth").alias("up_depth"))
    return stored(runs.join(above, "parent", "left").drop("parent").withColumn("run", F.monotonically_increasing_id()), "runs")


def _tour(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tour as a linked list of arcs (2 x run enters it, 2 x run + 1 leaves it), and each forked run's number of children."""
    above = ["up_conv", "up_depth"]
    children = runs.where("up_conv IS NOT NULL").withColumn("block", F.floor(F.col("conv_id") / BLOCK))
    blocks = children.groupBy(*above, "block").agg(F.min_by("run", "conv_id").alias("head"), F.count("*").alias("n"))
    blocks = blocks.withColumn("next_head", F.lead("head").over(Window.partitionBy(*above).orderBy("block")))
    siblings = stored(
        children.withColumn("sibling", F.lead("run").over(Window.partitionBy(*above, "block").orderBy("conv_id")))
        .join(blocks.select(*above, "block", "next_head"), [*above, "block"])
        .select("run", *above, F.coalesce("sibling", "next_head").alias("sibling"), (F.col("bottom") - F.col("top") + 1).alias("size")), "siblings")
    ends = runs.select(F.col("run").alias("up"), F.col("conv_id").alias("up_conv"), F.col("bottom").alias("up_depth"))
    forks = stored(blocks.groupBy(*above).agg(F.min_by("head", "block").alias("first_child"), F.sum("n").alias("n_children"))
                   .join(ends, above).select(F.col("up").alias("run"), "first_child", "n_children"), "forks")
    size = F.col("bottom") - F.col("top") + 1
    enter = runs.join(forks, "run", "left").select(
        (2 * F.col("run")).alias("id"), F.coalesce(2 * F.col("first_child"), 2 * F.col("run") + 1).alias("next"), size.alias("size"))
    leave = F.col("run") * 2 + 1
    onward = siblings.where("sibling IS NOT NULL").select(leave.alias("id"), (2 * F.col("sibling")).alias("next"), "size")
    upward = siblings.where("sibling IS NULL").join(ends, above).select(leave.alias("id"), (2 * F.col("up") + 1).alias("next"), "size")
    end = runs.where("up_conv IS NULL").select(leave.alias("id"), F.lit(None).cast("long").alias("next"), size.alias("size"))
    return stored(enter.unionAll(onward).unionAll(upward).unionAll(end), "tour"), forks.drop("first_child")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT) -> DataFrame:
    """The nodes of the trie over all conversations of ``turns`` (conv_id, turn, role, text).

    Turns are taken by number, those without one first, and equal numbers in a
    fixed order. Missing roles and texts count as empty. A node is a distinct
    sequence of first turns, the root the empty one. ``conversations`` names
    further conv_ids, which belong to the root alone if they have no turn. Turns
    without a conv_id belong to no conversation.

    Returns conv_id (the smallest of those that begin with the node's turns),
    depth, parent_conv_id, n_convs (how many begin so), n_children, n_leaves
    (childless nodes in the subtree, itself included), saved_tokens (words that
    need not be processed again in the subtree, if each node is processed once)
    and ends_sha256 (of the conv_ids that end here, ascending and joined by
    commas). Lists longer than ``short`` are ranked on many machines.
    """
    known = None if conversations is None else conversations.where("conv_id IS NOT NULL")
    prefixes = stored(conversation_prefixes(turns.where("conv_id IS NOT NULL"), known), "prefixes")
    nodes = stored(prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("parent").alias("parent"),
        F.first("words").alias("words")).withColumn("depth", F.col("node.depth")), "nodes")
    runs = _runs(nodes)
    tour, forks = _tour(runs)
    positions = rank_list(tour, short).groupBy(F.floor(F.col("id") / 2).alias("run")).agg(
        F.min("position").alias("enters"), F.max("position").alias("leaves"))
    placed = stored(
        nodes.join(runs.join(positions, "run").join(forks, "run", "left"), ["conv_id", "n_convs"]).select(
            "node", "conv_id", "depth", "n_convs",
            F.when(F.col("depth") == F.col("top"), F.col("up_conv")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
            F.when(F.col("depth") < F.col("bottom"), 1).otherwise(F.coalesce("n_children", F.lit(0))).alias("n_children"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
            (F.col("enters") + F.col("depth") - F.col("top")).alias("enters"),
            (F.col("leaves") + F.col("bottom") - F.col("depth")).alias("leaves")), "placed")
    arc = F.expr("""inline(array(
        struct(enters AS position, -1 AS sign, CAST(n_children = 0 AS bigint) AS leaf, saved AS worth),
        struct(leaves AS position, 1 AS sign, 0L AS leaf, 0L AS worth)))""")
    arcs = placed.select("conv_id", "depth", arc).withColumn("block", F.floor(F.col("position") / BLOCK))
    summed = running_totals(arcs, [], "block", ["position"], {"n_leaves": F.col("leaf"), "saved_tokens": F.col("worth")})
    # What lies between a node's two arcs, the first included.
    subtrees = summed.groupBy("conv_id", "depth").agg(
        F.sum(F.col("sign") * F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
        F.sum(F.col("sign") * F.col("saved_tokens") + F.col("worth")).alias("saved_tokens"))
    digests = id_digests(prefixes.where("last"))
    return (placed.join(subtrees, ["conv_id", "depth"]).join(digests, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("n_children").cast("long").alias("n_children"),
                    "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
