"""Token counts per document from flat files of token ids that have no index.

Such a file holds nothing but ids, each document closed by a separator. Blocks
of a file are searched in parallel. A document that crosses blocks is stitched
together by a prefix scan: each block learns where the last separator before
it stands and how many there were.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.storage import open_input, open_output, run_folder, stored
from sessionlens.llm.tokens import word_ids

#: Ids searched at a time.
BLOCK_IDS = 4_000_000


def write_flat(docs: DataFrame, tokenizer: str, folder: str, separator: int) -> DataFrame:
    """Writes each partition of ``docs`` (doc_id, text) as a flat file of unsigned 16-bit ids.

    Returns a row per document: file, nth (its place in the file, from 0) and
    doc_id. Special tokens spelled out in a text are encoded as plain text, so
    the separator never occurs inside a document.
    """
    def write(batches):
        encoder = word_ids(tokenizer, "<u2", specials_as_text=True)
        end = np.array([separator], "<u2").tobytes()
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.u16"
        n = 0
        with open_output(folder, name) as sink:
            for batch in batches:
                for text in batch["text"]:
                    sink.write(encoder.encode(text.as_py()) + end)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(batch), pa.string()), pa.array(np.arange(n, n + len(batch))),
                     batch["doc_id"]], ["file", "nth", "doc_id"])
                n += len(batch)

    return stored(docs.select(F.col("doc_id").cast("long"), "text")
                  .mapInArrow(write, "file string, nth long, doc_id long"), "flat-files")


def count_tokens(files: DataFrame, folder: str, separator: int, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Counts the ids of each document in flat files; ``files`` names them in its column ``file``.

    Returns file, nth (the document's place in the file, from 0), start (ids
    and separators before it) and n_tokens, without the separator. Ids after a
    file's last separator belong to no document.
    """
    def blocks(batches):
        for batch in batches:
            for name in batch["file"].to_pylist():
                with open_input(folder, name) as source:
                    starts = np.arange(0, source.size() // 2, block_ids)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(starts), pa.string()), pa.array(starts)],
                                                 ["file", "block"])

    def search(batches):
        for batch in batches:
            for name, block in zip(*(c.to_pylist() for c in batch.columns)):
                with open_input(folder, name) as source:
                    source.seek(2 * block)
                    ids = np.frombuffer(source.read(2 * block_ids), "<u2")
                ends = np.flatnonzero(ids == separator) + block
                columns = [name] * len(ends), np.full(len(ends), block), np.arange(len(ends)), ends
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    columns, (pa.string(), pa.int64(), pa.int64(), pa.int64()))], ["file", "block", "in_block", "end"])

    names = files.select("file").distinct()
    spread = names.mapInArrow(blocks, "file string, block long").repartition(F.col("file"), F.col("block"))
    ends = stored(spread.mapInArrow(search, "file string, block long, in_block long, end long"), "separators")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scan = (ends.groupBy("file", "block").agg(F.count("*").alias("n"), F.max("end").alias("last"))
            .select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                    (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("open")))
    in_block = Window.partitionBy("file", "block").orderBy("in_block")
    return (ends.withColumn("start", F.lag("end").over(in_block) + 1)
            .join(scan, ["file", "block"])
            .select("file", (F.col("before") + F.col("in_block")).alias("nth"),
                    F.coalesce("start", "open").alias("start"),
                    (F.col("end") - F.coalesce("start", "open")).alias("n_tokens")))


def document_token_counts(docs: DataFrame, tokenizer: str, separator: int = 49407,
                          block_ids: int = BLOCK_IDS) -> DataFrame:
    """Token count of every text: doc_id and n_tokens, found by searching flat token files.

    Null and empty texts have 0 tokens. Each row of ``docs`` gives one row,
    also where doc_ids are null or repeated; other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "flat")
    listed = write_flat(docs, tokenizer, folder, separator)
    counts = count_tokens(listed, folder, separator, block_ids)
    return listed.join(counts, ["file", "nth"]).select("doc_id", "n_tokens", "file", "start")
