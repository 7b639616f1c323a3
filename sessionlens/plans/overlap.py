"""Analysis tasks that select the same sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.plans.all_tasks import task_session_membership
from sessionlens.sources.checkpoints import stored


def segment_overlap(actions: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """For every two valid tasks that select a common session: both sizes, the common sessions and their Jaccard similarity.

    Sessions are first counted by the set of tasks that select them. There are
    far fewer such sets than sessions, and only the sets are taken apart into pairs.
    """
    members = task_session_membership(actions, users, tasks)
    sets = stored(members.groupBy("session_id").agg(F.array_sort(F.collect_set("task_id")).alias("tasks"))
                  .groupBy("tasks").agg(F.count("*").alias("n")), "task_sets")
    sizes = sets.select(F.explode("tasks").alias("task"), "n").groupBy("task").agg(F.sum("n").alias("size"))
    pairs = (sets.select("n", "tasks", F.explode("tasks").alias("task_a"))
             .select("n", "task_a", F.explode(F.filter("tasks", lambda t: t > F.col("task_a"))).alias("task_b"))
             .groupBy("task_a", "task_b").agg(F.sum("n").alias("common_sessions")))
    return (pairs.join(sizes.toDF("task_a", "sessions_a"), "task_a").join(sizes.toDF("task_b", "sessions_b"), "task_b")
            .select("task_a", "task_b", "sessions_a", "sessions_b", "common_sessions",
                    (F.col("common_sessions") / (F.col("sessions_a") + F.col("sessions_b") - F.col("common_sessions"))).alias("similarity")))
