"""Token sequences of equal length in Arrow stream files.

The corpus becomes one run of token ids, in ascending order of doc_id, cut
into rows of ``length`` ids. Every column is a fixed-size list, so row i of a
mapped file lies at a computable place and is read without a copy:

* ``input_ids``: the ids, as unsigned 16-bit numbers
* ``used``: false only for the padding after a file's last document
* ``document_end``: true at each document's last id

A second file beside it lists the documents, in the same order.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.storage import open_input, open_output, run_folder, stored
from sessionlens.llm.tokens import word_ids

#: Rows in each record batch of a file.
BATCH_ROWS = 512


def sequence_schema(length: int) -> pa.Schema:
    """The columns of a sequence file with ``length`` ids a row."""
    return pa.schema([("input_ids", pa.list_(pa.uint16(), length)), ("used", pa.list_(pa.bool_(), length)),
                      ("document_end", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Appends documents to one sequence file; holds at most one batch and one document in memory."""

    def __init__(self, sink, length: int):
        self.length = length
        self.schema = sequence_schema(length)
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.ids = bytearray()
        self.ends: list[int] = []

    def add(self, ids: bytes) -> None:
        """Adds one document's ids, its end id included."""
        self.ids += ids
        self.ends.append(len(self.ids) // 2 - 1)
        if len(self.ids) >= 2 * BATCH_ROWS * self.length:
            self._write(len(self.ids) // (2 * self.length))

    def _write(self, rows: int) -> None:
        size = rows * self.length
        ids = np.zeros(size, "<u2")
        present = min(size, len(self.ids) // 2)
        ids[:present] = np.frombuffer(bytes(self.ids[:2 * present]), "<u2")
        ends = np.zeros(size, bool)
        ends[[x for x in self.ends if x < size]] = True
        for at in range(0, rows, BATCH_ROWS):
            part = slice(at * self.length, (at + BATCH_ROWS) * self.length)
            columns = ids[part], (np.arange(size) < present)[part], ends[part]
            self.stream.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in columns], schema=self.schema))
        del self.ids[:2 * present]
        self.ends = [x - size for x in self.ends if x >= size]

    def close(self) -> None:
        """Pads the last row and ends the stream."""
        if self.ids:
            self._write(-(-len(self.ids) // (2 * self.length)))
        self.stream.close()


def read_documents(source):
    """(number of ids, crc32 of the ids as unsigned 32-bit numbers) of each document in a sequence file."""
    size = crc = 0
    for batch in pa.ipc.open_stream(source):
        ids, used, ends = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in batch.schema.names)
        wide = memoryview(ids[used].astype("<u4").tobytes())
        at = 0
        for end in np.flatnonzero(ends) + 1:
            yield size + int(end) - at, zlib.crc32(wide[4 * at:4 * end], crc)
            size, crc, at = 0, 0, int(end)
        size, crc = size + len(wide) // 4 - at, zlib.crc32(wide[4 * at:], crc)


def open_sequences(folder: str, name: str) -> pa.Table:
    """A sequence file as a table over the mapped file: rows are read in any order without a copy."""
    return pa.ipc.open_stream(open_input(folder, name)).read_all()


def write_sequences(docs: DataFrame, tokenizer: str, folder: str, length: int = 2048, end_id: int = 2) -> DataFrame:
    """Writes the texts of ``docs`` (doc_id, text) as sequence files into ``folder``.

    Returns a row per file, in order: file_no, file, n_tokens. Each file has a
    range of doc_ids. A repeated task writes another file, and only files of
    tasks that succeeded are listed. Null texts count as empty; documents
    without an id come first, and those that share an id stay neighbours.
    """
    def write(batches):
        encoder = word_ids(tokenizer, "<u2")
        end = np.array([end_id], "<u2").tobytes()
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        writer = total = 0
        for batch in batches:
            if not writer and len(batch):
                sink, listing = open_output(folder, f"{name}.arrows"), open_output(folder, f"{name}.docs.arrows")
                writer = SequenceWriter(sink, length)
                index = pa.ipc.new_stream(listing, pa.schema([("doc_id", pa.int64())]))
            for text in batch["text"]:
                ids = encoder.encode(text.as_py()) + end
                total += len(ids) // 2
                writer.add(ids)
            if len(batch):
                index.write_batch(pa.RecordBatch.from_arrays([batch["doc_id"]], ["doc_id"]))
        if writer:
            writer.close()
            index.close()
            sink.close()
            listing.close()
            yield pa.RecordBatch.from_pylist([{"file_no": task.partitionId(), "file": name, "n_tokens": total}])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(write, "file_no long, file string, n_tokens long"), "sequence-files")


def read_sequences(files: DataFrame, folder: str) -> DataFrame:
    """Reads the files that ``write_sequences`` lists: doc_id, start, n_tokens and ids_crc32 per document."""
    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                documents = read_documents(open_input(folder, f"{row['file']}.arrows"))
                for ids in pa.ipc.open_stream(open_input(folder, f"{row['file']}.docs.arrows")):
                    sizes, sums = zip(*(next(documents) for _ in range(len(ids))))
                    starts = start + np.cumsum((0, *sizes))
                    start = int(starts[-1])
                    yield pa.RecordBatch.from_arrays(
                        [ids["doc_id"], pa.array(starts[:-1]), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return (placed.repartition(max(1, files.count()), "file_no")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def sequence_round_trip(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 2) -> DataFrame:
    """Writes ``docs`` as sequence files in the shared folder and returns what ``read_sequences`` finds there."""
    folder = run_folder(docs.sparkSession, "sequences")
    return read_sequences(write_sequences(docs, tokenizer, folder, length, end_id), folder)
