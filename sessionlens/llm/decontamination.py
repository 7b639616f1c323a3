"""Benchmark passages in documents, found by a prefix-filtered set join.

A *window* is as many consecutive words of a benchmark item as count as a leak;
a shorter item is one window. A window can only occur where all its shingles
(short word sequences) occur, so its rarest shingle is enough to look for it:

1. Shingles of the windows are counted over all documents. A window with a
   shingle that no document has is settled.
2. Every other window is ranked by rarity and represented by its rarest
   shingle, the prefix that a full containment needs.
3. Documents send out only the places of such shingles, with the words around
   them. They are joined to the windows, cut by length and position, and
   confirmed word by word.

Documents recognise shingles by a bitmap of bounded size. A benchmark of any
size works; a larger one only lets more places through to the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.storage import stored
from sessionlens.llm.words import LETTERS, mix, text_blocks, word_hashes

#: Words of a shingle.
SHINGLE = 3
#: Bits for each distinct shingle in the bitmap, and the most it may have in all (32 MB).
BITS_EACH, MOST_BITS = 64, 1 << 28

#: Bytes of words: letters, digits and everything beyond ASCII.
ALPHABET = LETTERS.copy()
ALPHABET[48:58] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS = np.random.default_rng(12).integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def normalised_words(data: np.ndarray, bounds: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The words of a block of texts in lower case, each followed by a space, and where each begins (and the last ends)."""
    inside = ALPHABET[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][np.diff(bounds) > 0]
    first[edges] = inside[edges]
    first = first[inside]
    letters = _LOWER[data[inside]]
    spaced = np.full(len(letters) + int(first.sum()), 32, np.uint8)
    spaced[np.arange(len(letters)) + np.cumsum(first) - 1] = letters
    starts = np.flatnonzero(first)
    return spaced.tobytes(), np.append(starts + np.arange(len(starts)), len(spaced))


def shingle_hashes(hashes: np.ndarray, left: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a shingle of ``words`` words begins, and its hash; ``left`` is the number of words from each to the end of its text."""
    at = np.flatnonzero(left >= words)
    total = np.full(len(at), words, np.uint64)
    for j in range(words):
        total += hashes[at + j] * _FACTORS[j]
    return at, mix(total)


def _words_left(counts: np.ndarray) -> np.ndarray:
    ends = np.repeat(np.cumsum(counts), counts)
    return ends - np.arange(len(ends))


def benchmark_windows(items: DataFrame, length: int) -> DataFrame:
    """The windows of each item: item_id, words, size and the hashes of its shingles in order."""

    def cut(batches):
        for batch in batches:
            ids = batch["item_id"]
            for begin, data, bounds in text_blocks(batch["text"]):
                (hashes,), counts = word_hashes(data, bounds, ALPHABET)
                text, starts = normalised_words(data, bounds)
                left = _words_left(counts)
                shingles = {}
                for k in range(1, SHINGLE + 1):
                    at, found = shingle_hashes(hashes, left, k)
                    shingles[k] = np.zeros(len(hashes), np.uint64)
                    shingles[k][at] = found
                rows = []
                for number, (end, count) in enumerate(zip(np.cumsum(counts).tolist(), counts.tolist())):
                    size, k = min(length, count), min(SHINGLE, length, count)
                    for w in range(end - count, end - size + 1 if count else 0):
                        rows.append((begin + number, text[starts[w]:starts[w + size]], size,
                                     shingles[k][w:w + size - k + 1].view(np.int64)))
                if rows:
                    number, words, size, found = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(number)), pa.array(words, pa.binary()).cast(pa.string()),
                         pa.array(size, pa.int32()), pa.array(found, pa.list_(pa.int64()))],
                        ["item_id", "words", "size", "shingles"])

    item = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(cut, f"item_id {item}, words string, size int, shingles array<long>")


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """A bitmap of the column ``shingle``; its size is bounded, so it can be sent to every task."""
    count = shingles.agg(F.approx_count_distinct("shingle")).first()[0]
    bits = min(1 << max(20, (BITS_EACH * count).bit_length()), MOST_BITS)
    place = F.col("shingle").bitwiseAND(F.lit(bits - 1)) + 1
    parts = shingles.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bitmap = np.zeros(bits // 8, np.uint8)
    for part, found in parts:
        bitmap[(part - 1) * 4096:part * 4096] = np.frombuffer(found, np.uint8)
    return bitmap


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(8 * len(bitmap) - 1)
    return bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def _counted_shingles(docs: DataFrame, bitmap, sizes: list[int]) -> DataFrame:
    """How often the documents have each shingle of the bitmap: shingle, n."""

    def count(batches):
        for batch in batches:
            for _, data, bounds in text_blocks(batch["text"]):
                (hashes,), counts = word_hashes(data, bounds, ALPHABET)
                left = _words_left(counts)
                found = [h[_marked(bitmap.value, h)] for k in sizes for _, h in [shingle_hashes(hashes, left, k)]]
                shingles, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(n)], ["shingle", "n"])

    return docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _shingle_places(docs: DataFrame, bitmap, sizes: list[int], length: int) -> DataFrame:
    """Each document's number of words and the places of its shingles in the bitmap, with the words around them."""
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("before", pa.string()), ("after", pa.string())])

    def find(batches):
        for batch in batches:
            for begin, data, bounds in text_blocks(batch["text"]):
                (hashes,), counts = word_hashes(data, bounds, ALPHABET)
                left = _words_left(counts)
                found = [(at[hit], h[hit]) for k in sizes for at, h in [shingle_hashes(hashes, left, k)]
                         for hit in [_marked(bitmap.value, h)]]
                at, shingles = (np.concatenate(c) for c in zip(*found))
                order = np.argsort(at, kind="stable")
                at, shingles = at[order], shingles[order]
                ends = np.cumsum(counts)
                text = np.searchsorted(ends, at, side="right")
                before = after = []
                if len(at):
                    words, starts = normalised_words(data, bounds)
                    first = starts[np.maximum(at - length + 1, ends[text] - counts[text])].tolist()
                    last = starts[np.minimum(at + length, ends[text])].tolist()
                    middle = starts[at].tolist()
                    before = [words[a:b] for a, b in zip(first, middle)]
                    after = [words[a:b] for a, b in zip(middle, last)]
                places = pa.StructArray.from_arrays(
                    [pa.array(shingles.view(np.int64)), pa.array((at - (ends - counts)[text]).astype(np.int32)),
                     pa.array(before, pa.binary()).cast(pa.string()), pa.array(after, pa.binary()).cast(pa.string())],
                    fields=list(place))
                edges = pa.array(np.searchsorted(text, np.arange(len(counts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(begin, len(counts)), pa.array(counts.astype(np.int64)),
                     pa.ListArray.from_arrays(edges, places)], ["doc_id", "n_words", "places"])

    doc = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {doc}, n_words long, places array<struct<shingle: long, at: int, before: string, after: string>>")


def _covered(spans: str) -> F.Column:
    """Number of words in a set of spans that may overlap."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, x: F.struct(F.greatest(a["end"], x["end"]).alias("end"),
                              (a["n"] + F.greatest(x["end"] - F.greatest(a["end"], x["start"]), F.lit(0))).alias("n")),
        lambda a: a["n"])


def benchmark_leaks(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """What each document (doc_id, text) shares with benchmark items (item_id, text).

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as
    a-z. A passage leaks if it equals ``length`` consecutive words of an item,
    or a whole item of fewer words. Returns one row per row of ``docs``: doc_id,
    n_words, n_hit (words inside a leak), items (ids of the items that leak, as
    text, ascending) and spans (first and past-the-last word of each leak).
    Null or empty texts have no words; items without words leak nowhere; an
    item without an id marks words but is not listed. Repeated items count
    once, repeated documents each for themselves.
    """
    spark = docs.sparkSession
    windows = stored(benchmark_windows(items, length), "benchmark_windows")
    sizes = sorted(min(SHINGLE, r["size"]) for r in windows.select(F.least("size", F.lit(SHINGLE)).alias("size")).distinct().collect())
    bitmap = spark.sparkContext.broadcast(_bitmap(windows.select(F.explode("shingles").alias("shingle"))))
    counts = _counted_shingles(docs, bitmap, sizes or [SHINGLE])
    ranked = (windows.dropDuplicates(["words"]).select("words", "size", F.posexplode("shingles").alias("at", "shingle"))
              .join(counts, "shingle", "left")
              .groupBy("words", "size").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "shingle")).alias("rarest")))
    head = F.expr("if(rarest.at > 0, substring_index(words, ' ', rarest.at) || ' ', '')")
    prefixes = stored(ranked.where("rarest.n > 0").select(
        "words", "size", "rarest.shingle", F.col("rarest.at").alias("ahead"), head.alias("head"))
        .withColumn("rest", F.expr("substring(words, length(head) + 1)")), "benchmark_prefixes")
    bitmap = spark.sparkContext.broadcast(_bitmap(prefixes))
    texts = stored(_shingle_places(docs, bitmap, sizes or [SHINGLE], length)
                   .withColumn("row", F.monotonically_increasing_id()), "shingle_places")

    start = F.col("at") - F.col("ahead")
    places = texts.where(F.size("places") > 0).select("row", "n_words", F.inline("places"))
    found = (places.join(prefixes, "shingle")
             .where((start >= 0) & (start + F.col("size") <= F.col("n_words"))
                    & F.endswith(F.concat(F.lit(" "), "before"), F.concat(F.lit(" "), "head"))
                    & F.startswith("after", "rest"))
             .select("row", "words", F.struct(start.alias("start"), (start + F.col("size")).alias("end")).alias("span")))
    named = windows.select("words", F.col("item_id").cast("string").alias("item")).distinct()
    leaks = found.join(named, "words").groupBy("row").agg(
        F.array_sort(F.collect_set("span")).alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    return texts.drop("places").join(leaks, "row", "left").select(
        "doc_id", "n_words", F.coalesce(_covered("spans"), F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>")).alias("spans"))
