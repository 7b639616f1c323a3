"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation, three rounds of sign flips and a fast Hadamard
transform, turns each vector; its bucket is the signed axis it then lies
closest to. A query looks into the buckets of its closest axes in several
tables and ranks what it finds there by the exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.storage import stored

#: Tables, and buckets that a query looks into in each, at least. Wider vectors have more buckets: there it is a quarter
#: of them, and three eighths beyond 128 numbers. Vectors without any structure need this many for 90 % recall.
TABLES, PROBES = 4, 32
#: Bytes of vectors in one batch of hashed rows, about.
BATCH_BYTES = 16_000_000
#: Candidates and queries that one task compares at a time; larger buckets are split.
PART_ROWS = 20_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the row length is a power of two."""
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.concatenate((pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]), axis=2).reshape(x.shape)
        half *= 2
    return x / np.sqrt(x.shape[1])


def closest_axes(vectors: np.ndarray, longest: float, table: int, count: int, candidate: bool) -> np.ndarray:
    """Numbers of the signed axes closest to each rotated vector: ``count``, for a query at least the share that its width needs.

    Shorter vectors have smaller inner products. A stored vector therefore
    gets the length it lacks to ``longest`` in a direction that no query has.
    """
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    signs = np.random.default_rng(table).choice((-1.0, 1.0), (4, size))
    turned = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    for flip in signs[:3]:
        turned = hadamard(turned * flip)
    if candidate:
        lacking = np.sqrt(np.maximum(0, longest ** 2 - (vectors ** 2).sum(axis=1)))
        lacking[lacking < 1e-3 * longest] = 0
        turned = turned + lacking[:, None] * signs[3] / np.sqrt(size)
    both = np.concatenate((turned, -turned), axis=1)
    share = size // 2 if size <= 128 else size * 3 // 4
    count = min(count if candidate else max(count, share), 2 * size)
    return np.argpartition(-both, count - 1, axis=1)[:, :count] + table * 2 * size


def hash_vectors(vectors: DataFrame, longest: float, tables: int, probes: int, candidate: bool) -> DataFrame:
    """A row for each bucket of each vector in each table."""
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                for rows, block in by_width(part["vector"]):
                    for table in range(tables):
                        axes = closest_axes(block, longest, table, probes, candidate)
                        step = max(1, BATCH_BYTES // (block[0].nbytes * axes.shape[1]))
                        for i in range(0, len(rows), step):
                            picked = pa.array(np.repeat(rows[i:i + step], axes.shape[1]))
                            yield pa.RecordBatch.from_arrays(
                                [*(part[c].take(picked) for c in ("vec_id", "vector")),
                                 pa.array(axes[i:i + step].ravel(), pa.int32())], ["vec_id", "vector", "bucket"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "vec_id long, vector binary, bucket int")


def by_width(packed: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Packed vectors as one matrix for each length that occurs, with their row numbers."""
    raw = packed.to_pylist()
    widths = np.array([len(x) for x in raw])
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        yield rows, np.frombuffer(b"".join(raw[i] for i in rows), "<f8").reshape(len(rows), -1)


def usable_vectors(table: DataFrame, is_query: Column) -> DataFrame:
    """vec_id, vector (packed doubles), norm and whether it is a query, for whole, finite vectors other than zero."""
    def run(batches):
        for batch in batches:
            rows = []
            for vec_id, query, values in zip(batch["vec_id"].to_pylist(), batch["query"].to_pylist(), batch["embedding"]):
                if vec_id is None or not values.is_valid or values.values.null_count:
                    continue
                vector = values.values.to_numpy(zero_copy_only=False).astype("<f8")
                if vector.any() and np.isfinite(vector).all():
                    rows.append((vec_id, vector.tobytes(), float(np.sqrt((vector ** 2).sum())), bool(query)))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.float64(), pa.bool_()))],
                ["vec_id", "vector", "norm", "query"])

    return (table.select(F.col("vec_id").cast("long"), "embedding", is_query.alias("query"))
            .mapInArrow(run, "vec_id long, vector binary, norm double, query boolean"))


def best(queries: np.ndarray, own: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int):
    """Query number, vec_id and score of each query's ``k`` largest inner products; ``ids`` ascend, so ties go to the smaller."""
    for at in range(0, len(queries), 64):
        # einsum adds up each pair in the same order, so that equal vectors get equal scores
        scores = np.einsum("ik,jk->ij", queries[at:at + 64], candidates)
        scores[own[at:at + 64, None] == ids] = -np.inf
        last = np.partition(scores, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k), None]
        above, level = scores > last, (scores == last) & np.isfinite(scores)
        level &= np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)
        row, column = np.nonzero(above | level)
        yield own[at + row], ids[column], scores[row, column]


def search(vectors: DataFrame, queries: DataFrame, longest: float, k: int, tables: int, probes: int) -> DataFrame:
    """query_id, vec_id and score of the ``k`` best candidates of each query in each part of each bucket it looks into."""
    held = hash_vectors(vectors, longest, tables, 1, True)
    asked = hash_vectors(queries, longest, tables, probes, False)

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias(name))

    # One row for each signed axis and table, however many vectors there are.
    split = F.broadcast(parts(held, "stored_parts").join(parts(asked, "asked_parts"), "bucket"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(split, "bucket")
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_parts")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)))
                .select("vec_id", "vector", "bucket", "stored", "asked").groupBy("bucket", "stored", "asked"))

    def compare(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        matrices = {c.shape[1]: (rows, c) for rows, c in by_width(candidates["vector"])}
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for rows, block in by_width(wanted["vector"]):
            if block.shape[1] in matrices:
                at, matrix = matrices[block.shape[1]]
                found += best(block, wanted["vec_id"].to_numpy()[rows], matrix, candidates["vec_id"].to_numpy()[at], k)
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return (dealt(held, "stored", "asked").cogroup(dealt(asked, "asked", "stored"))
            .applyInArrow(compare, "query_id long, vec_id long, score double"))


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``table`` (vec_id, embedding) nearest to each row that ``is_query`` selects.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id. A query is not its own
    neighbour. Vectors that are null or zero, or hold null or non-finite
    numbers, take no part, nor do rows without an id; only vectors of equal
    length are compared. Rows that repeat an id count once. Queries for which
    the buckets hold fewer than ``k`` rows are compared with all vectors.
    """
    vectors = stored(usable_vectors(table, is_query), "vectors")
    longest = vectors.agg(F.max("norm")).first()[0] or 1.0
    queries = vectors.where("query")

    def distinct(rows: DataFrame) -> DataFrame:
        return rows.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))

    found = stored(distinct(search(vectors, queries, longest, k, TABLES, PROBES)), "neighbours")
    full = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(full, "vec_id", "left_anti")
    everywhere = distinct(search(vectors, short, longest, k, 1, 1 << 30))
    found = found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(everywhere)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
