"""Who comes back, and which sessions to look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens import schemas
from sessionlens.functions.parsing import hour_key, parse_action_time, parse_date
from sessionlens.sources.checkpoints import stored


def user_retention(actions: DataFrame) -> DataFrame:
    """For users first active on a day, the share active again each number of days later.

    A user is active on the valid load dates of their rows. The log is read
    once and reduced to each user's distinct days.
    """
    days = (actions.where("user_id IS NOT NULL").select("user_id", parse_date("date").alias("day")).where("day IS NOT NULL")
            .groupBy("user_id").agg(F.collect_set("day").alias("days")))
    active = (days.select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day"))
              .groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("days_later")).agg(F.count("*").alias("active_users")))
    # Everyone is active on their first day.
    size = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return active.withColumn("cohort_size", size).select(
        "cohort_date", "days_later", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def sampled_sessions(actions: DataFrame, one_in: int = 100) -> DataFrame:
    """Of the sessions that start in each hour, one in ``one_in`` (rounded up) with the smallest digests of their ids.

    Returns session_id and date_hour. Digests are counted by their first
    digits, which gives the place of the last one drawn; only the few sessions
    that share those digits are sorted.
    """
    starts = stored(
        actions.where("session_id IS NOT NULL AND user_id IS NOT NULL")
        .select("session_id", parse_action_time("action_time").alias("ts"))
        .groupBy("session_id").agg(F.min("ts").alias("start")).where("start IS NOT NULL")
        .select("session_id", hour_key("start").alias("date_hour"), F.sha2("session_id", 256).alias("digest"))
        .withColumn("digits", F.substring("digest", 1, 3)), "session_starts")
    hour = Window.partitionBy("date_hour")
    before = hour.orderBy("digits").rowsBetween(Window.unboundedPreceding, -1)
    counts = starts.groupBy("date_hour", "digits").agg(F.count("*").alias("n")).select(
        "date_hour", "digits",
        (F.ceil(F.sum("n").over(hour) / one_in) - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("open"))
    place = F.row_number().over(Window.partitionBy("date_hour", "digits").orderBy("digest"))
    return (starts.join(counts.where("open > 0"), ["date_hour", "digits"])
            .withColumn("place", place).where("place <= open").select("session_id", "date_hour"))


def session_sample(actions: DataFrame, one_in: int = 100) -> DataFrame:
    """All actions of the sessions that ``sampled_sessions`` draws, unchanged, with the hour in which the session starts."""
    return (actions.where("user_id IS NOT NULL").join(sampled_sessions(actions, one_in), "session_id")
            .select("date_hour", *schemas.ACTION_COLUMNS))
