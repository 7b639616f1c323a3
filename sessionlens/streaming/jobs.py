"""Streaming ingest, session rollup and task reports over an appended action log.

The source is a folder that receives action Parquet files.  Each job keeps
its progress in a checkpoint folder, so a restart resumes from the last
committed micro-batch.  Writes happen in ``foreachBatch`` and are keyed by
the batch id (a batch's output folder is overwritten when the batch is
replayed), which makes every batch idempotent and the whole job
exactly-once: a restart neither loses nor repeats rows.

Sessions are never closed by a watermark: a late action may belong to any
session, so the stateful operators keep one state row per session.  For
large state, run with the RocksDB state store provider.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens import schemas
from sessionlens.functions.parsing import parse_date
from sessionlens.operators import actions as act
from sessionlens.operators.sessions import finish_session, session_actions, session_partial_aggs
from sessionlens.operators.stats import COUNTER_COLUMNS, session_ratios
from sessionlens.plans import all_tasks
from sessionlens.sources.checkpoints import run_folder
from sessionlens.sources.files import complete_partitions, is_folder, write_replacing, write_replacing_partitions
from sessionlens.sources.tables import scan_tasks, scan_users, table_path
from sessionlens.streaming.upserts import UpsertLog, latest_versions


@dataclass(frozen=True)
class StreamSource:
    """A folder receiving action files; ``pattern`` selects the files that belong to the log."""

    folder: str
    pattern: str = "*.parquet"
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(schemas.ACTION_SCHEMA).option("pathGlobFilter", self.pattern)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.folder)


def _run(query_builder, checkpoint: str, available_now: bool, timeout_s: float | None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        if q.awaitTermination(timeout_s) is False:
            q.stop()
            raise TimeoutError(f"the stream has not read all files after {timeout_s} s; a rerun continues it")
    return q


def _batch_folder(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch_id={batch_id}")


# --- ingest ---------------------------------------------------------------------

def ingest_stream(spark: SparkSession, source: StreamSource, table_path: str, quarantine_path: str,
                  checkpoint: str, available_now: bool = True, timeout_s: float | None = None):
    """Type arriving actions into ``table_path`` and quarantine unusable rows, exactly once.

    Each micro-batch is written under its batch id (typed rows also by date);
    a replayed batch overwrites its own folders.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.persist()
        good, bad = act.split_actions(tagged)
        write_replacing(good, _batch_folder(table_path, batch_id), ["date"])
        write_replacing(bad, _batch_folder(quarantine_path, batch_id))
        tagged.unpersist()

    return _run(source.read(spark).writeStream.foreachBatch(write_batch), checkpoint, available_now, timeout_s)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed action table written by ``ingest_stream``."""
    return spark.read.schema(schemas.CLEAN_ACTION_SCHEMA).parquet(table_path).select(*schemas.CLEAN_ACTION_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantined raw rows written by ``ingest_stream``, with their reasons."""
    return spark.read.parquet(quarantine_path).select(*schemas.ACTION_COLUMNS, "reason")


# --- session rollup ----------------------------------------------------------------

def session_rollup_stream(spark: SparkSession, source: StreamSource, log_path: str, checkpoint: str,
                          available_now: bool = True, timeout_s: float | None = None):
    """Maintain the session rollup incrementally; each batch upserts the sessions it changed.

    The state store keeps every session's mergeable partial aggregates; in
    update mode each batch emits the full current row of each session it
    touched, added to the session log under the batch id.  The current
    table is the latest version of every session (``current_sessions``).
    """
    rolled = session_actions(source.read(spark)).groupBy("session_id").agg(*session_partial_aggs())

    log = UpsertLog(spark, log_path, ["session_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log.add(finish_session(batch), batch_id)

    return _run(rolled.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint,
                available_now, timeout_s)


def current_sessions(spark: SparkSession, log_path: str) -> DataFrame:
    """The session table: the latest version of every session in the log."""
    return UpsertLog(spark, log_path, ["session_id"]).current().select(*schemas.SESSION_COLUMNS)


# --- task reports ------------------------------------------------------------------

def session_report_stream(spark: SparkSession, source: StreamSource, users: DataFrame, tasks: DataFrame,
                          days_path: str, counters_path: str, report_path: str, checkpoint: str,
                          available_now: bool = True, timeout_s: float | None = None):
    """Keep every valid task's report current while actions arrive.

    The state store keeps the mergeable partials of each (session, load date);
    a batch emits those it changed, and they are kept as a table
    (``days_path``).  The sessions a batch touches are counted per task with
    the all-task plan as they were before the batch and as they are after it.
    The difference is added to the tasks' counters, of which each batch stores
    the new totals.  Late rows simply update their day.  A batch reads only
    what earlier batches wrote, so a replay gives the same totals, and a restart
    resumes from the checkpoint.
    """
    log = UpsertLog(spark, days_path, ["session_id", "load_date"])
    rows = session_actions(source.read(spark), parse_date("date").alias("load_date")).where(F.col("load_date").isNotNull())
    changed = rows.groupBy("session_id", "load_date").agg(*session_partial_aggs())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log.add(batch, batch_id)
        new = spark.read.parquet(_batch_folder(days_path, batch_id))
        touched = new.select("session_id").distinct()
        earlier = log.versions(batch_id)
        before = new.limit(0) if earlier is None else latest_versions(
            earlier.join(touched, "session_id", "left_semi"), log.key).select(*new.columns)
        before = before.persist()
        after = before.join(new, log.key, "left_anti").unionByName(new)
        counts = [all_tasks.AllTasksPlan(None, users, tasks, days=d).counters() for d in (after, before)]
        change = counts[0].unionByName(counts[1].select(
            "task_id", *[(-F.col(c)).alias(c) for c in COUNTER_COLUMNS]))
        done = [i for i in map(int, complete_partitions(spark, counters_path, "batch_id")) if i < batch_id]
        if done:
            change = change.unionByName(spark.read.parquet(_batch_folder(counters_path, max(done))))
        totals = change.groupBy("task_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTER_COLUMNS])
        write_replacing(totals, _batch_folder(counters_path, batch_id))
        before.unpersist()
        stored = spark.read.parquet(_batch_folder(counters_path, batch_id))
        write_replacing_partitions(session_ratios(stored), report_path, ["task_id"])

    return _run(changed.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint,
                available_now, timeout_s)


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The report rows written by ``session_report_stream``."""
    df = spark.read.parquet(report_path)
    return df.select(F.col("task_id").cast("bigint"), *all_tasks.REPORT_COLUMNS[1:])


# --- jobs over a folder of tables ------------------------------------------------------

def _table_source(spark: SparkSession, tables_dir: str) -> StreamSource:
    """The action log of a folder of tables, which is one file or a folder of files."""
    path = table_path(tables_dir, "visit_actions")
    return StreamSource(path, "*") if is_folder(spark, path) else StreamSource(tables_dir, os.path.basename(path))


def stream_actions_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the action log through the ingest job and return the typed table it built."""
    run = run_folder(spark, "stream_actions_ingest")
    ingest_stream(spark, _table_source(spark, tables_dir), os.path.join(run, "actions"), os.path.join(run, "quarantine"),
                  os.path.join(run, "checkpoint"))
    return read_ingested(spark, os.path.join(run, "actions"))


def stream_session_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the action log through the incremental rollup and return the current session table."""
    run = run_folder(spark, "stream_session_rollup")
    session_rollup_stream(spark, _table_source(spark, tables_dir), os.path.join(run, "sessions"),
                          os.path.join(run, "checkpoint"))
    return current_sessions(spark, os.path.join(run, "sessions"))


def stream_session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the action log through the incremental task reports and return the final report rows."""
    run = run_folder(spark, "stream_session_report")
    users = scan_users(spark, os.path.join(tables_dir, "user_profiles.parquet"))
    tasks = scan_tasks(spark, os.path.join(tables_dir, "analysis_tasks.parquet"))
    session_report_stream(spark, _table_source(spark, tables_dir), users, tasks, os.path.join(run, "days"),
                          os.path.join(run, "counters"), os.path.join(run, "report"), os.path.join(run, "checkpoint"))
    return read_report(spark, os.path.join(run, "report"))
