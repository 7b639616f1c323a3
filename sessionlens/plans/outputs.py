"""Jobs that write their results: tables a rerun replaces, keyed outputs and resumable runs.

Every writer takes its output location as an argument.  Replacement is done
with Spark's dynamic partition overwrite, which swaps in the new partitions
only when the write job commits, so a stopped run leaves the earlier output
in place rather than a half-written one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens import schemas
from sessionlens.functions.parsing import parse_date
from sessionlens.operators import actions as act
from sessionlens.operators import records, sessions, tasks as task_ops
from sessionlens.operators.stats import session_ratios
from sessionlens.plans import all_tasks, report
from sessionlens.sources import tables
from sessionlens.sources.checkpoints import stored
from sessionlens.sources.files import partition_path, write_replacing, write_replacing_partitions


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def write_session_table(enriched: DataFrame, path: str) -> None:
    """Store the enriched session table partitioned by the day its session starts; a rebuild replaces it."""
    out = enriched.withColumn("start_date", sessions.start_date(enriched))
    write_replacing(out, path, ["start_date"])


def read_session_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored session table with its columns in declared order."""
    return spark.read.parquet(path).select(*schemas.ENRICHED_SESSION_COLUMNS)


def ingest_action_files(spark: SparkSession, raw_path: str, table_path: str, quarantine_path: str,
                        load_id: str = "default") -> None:
    """Load raw action files into the typed action table and quarantine the unusable rows.

    The raw files are read with the declared twelve-column schema.  Typed rows
    go to ``table_path`` partitioned by date; reloading a date replaces that
    date's rows, also by none if all its new rows are unusable, and leaves
    other dates alone.  Rejected rows keep their raw
    values and a reason and go to ``quarantine_path`` under ``load_id``;
    reloading the same load replaces its quarantine.  The raw files are
    scanned once per output.
    """
    raw = tables.scan_actions(spark, raw_path)
    good, bad = act.split_actions(raw)
    write_replacing_partitions(good, table_path, ["date"])
    loaded = bad.select(parse_date("date").alias("date")).where("date IS NOT NULL").distinct()
    for row in loaded.join(good.select("date").distinct(), "date", "left_anti").collect():  # days, not rows
        day = partition_path(table_path, "date", row["date"])
        if _exists(spark, day):
            write_replacing(good.drop("date").limit(0), day)
    write_replacing_partitions(bad.withColumn("load_id", F.lit(load_id)), quarantine_path, ["load_id"])


def read_action_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed action table in declared column order."""
    return spark.read.schema(schemas.CLEAN_ACTION_SCHEMA).parquet(table_path).select(*schemas.CLEAN_ACTION_COLUMNS)


def append_report(report_rows: DataFrame, path: str) -> None:
    """Append report rows to a file-based statistics table (an insert: reruns add rows again)."""
    report_rows.select(*all_tasks.REPORT_COLUMNS).write.mode("append").parquet(path)


def run_session_report(spark: SparkSession, tables_dir: str, task_id, stats_path: str) -> DataFrame:
    """Look the task up, fail clearly when it is missing, unknown or invalid, and append its report row."""
    t = tables.Tables(spark, tables_dir)
    row = report.session_report(t.actions, t.users, t.tasks, task_id)
    append_report(row, stats_path)
    return row


def run_all_tasks(spark: SparkSession, actions: DataFrame, users: DataFrame, task_table: DataFrame,
                  out_dir: str, resume: bool = False, tasks_per_commit: int = 500) -> None:
    """Report every valid task into ``out_dir/results`` keyed by task id; list rejected tasks.

    ``out_dir/rejected`` receives every invalid task with its reason.
    Results are partitioned by ``task_id``: a rerun replaces the rows of the
    tasks it computes and nothing else. Tasks are committed in groups of about
    ``tasks_per_commit``. The log is read once for all groups: what they share
    is stored first. With ``resume`` the tasks already present in the results
    are skipped, so a run that stopped halfway keeps its finished groups.
    """
    write_replacing(task_ops.validate_tasks(task_table), os.path.join(out_dir, "rejected"))
    results_path = os.path.join(out_dir, "results")
    todo = task_table
    if resume and _exists(spark, results_path):
        done = spark.read.parquet(results_path).select("task_id").distinct()
        todo = task_table.join(done, "task_id", "left_anti")
    groups = -(-task_ops.valid_tasks(todo).count() // tasks_per_commit)
    if groups <= 1:
        rows = all_tasks.session_report_all_tasks(actions, users, todo)
        write_replacing_partitions(rows, results_path, ["task_id"])
        return
    # Written once: later commits must not change which tasks were left to do.
    todo = stored(todo.withColumn("commit", F.pmod(F.xxhash64("task_id"), F.lit(groups))), "tasks_to_do")
    days = stored(all_tasks.AllTasksPlan(actions, users, todo).days(), "session_days")
    for group in range(groups):
        plan = all_tasks.AllTasksPlan(None, users, todo.where(F.col("commit") == group), days=days)
        write_replacing_partitions(session_ratios(plan.counters()), results_path, ["task_id"])


def read_all_task_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored report rows, one per task, in report column order; tasks that the last run rejected have none."""
    rejected = spark.read.parquet(os.path.join(out_dir, "rejected")).select("task_id")
    df = spark.read.parquet(os.path.join(out_dir, "results")).join(rejected, "task_id", "left_anti")
    return df.select(F.col("task_id").cast("bigint"), *all_tasks.REPORT_COLUMNS[1:])


def export_segment(spark: SparkSession, tables_dir: str, task_id, base_path: str) -> DataFrame:
    """Write one task's selected sessions to its own folder under ``base_path``, replacing earlier output for it."""
    t = tables.Tables(spark, tables_dir)
    rows = report.segment_sessions(t.actions, t.users, t.tasks, task_id)
    write_replacing(rows.drop("task_id"), partition_path(base_path, "task_id", int(task_id)))
    return rows


def export_segment_and_count(spark: SparkSession, tables_dir: str, task_id, base_path: str) -> dict:
    """Export one task's selected sessions and return its sixteen counters, from the same pass.

    The counters are observed metrics of the write (``DataFrame.observe``),
    so the sessions are computed once for both the export and the counts.
    """
    from pyspark.sql import Observation

    from sessionlens.operators.stats import counter_aggs
    t = tables.Tables(spark, tables_dir)
    rows = report.segment_sessions(t.actions, t.users, t.tasks, task_id)
    observation = Observation("segment_counters")
    write_replacing(rows.observe(observation, *counter_aggs()).drop("task_id"),
                    partition_path(base_path, "task_id", int(task_id)))
    return dict(observation.get)


def write_patched_records(records_df: DataFrame, patches: DataFrame, path: str) -> None:
    """Write every record after its winning patches, replacing the earlier version of the output."""
    write_replacing(records.packed_records_patch(records_df, patches), path)
