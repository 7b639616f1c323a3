"""Rolling actions up into sessions and attaching the owner's profile.

A session is given by ``session_id``; it is never inferred from gaps.  The
rollup is one ``groupBy("session_id")``: Spark aggregates partially on the map
side, so even a session holding a large share of all rows reaches the shuffle
as one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens import schemas
from sessionlens.functions.parsing import hour_key, nonempty, parse_action_time, seconds_between


def owner_key(ts: Column, user_id: Column) -> Column:
    """Ordering key of candidate owners: parsed times first, then earliest, then smallest user id."""
    return F.struct(ts.isNull().alias("no_time"), ts.alias("ts"), user_id.alias("user_id"))


def session_actions(actions: DataFrame, *extra: Column) -> DataFrame:
    """Actions that belong to a session: non-null session and user id, time parsed.

    ``extra`` columns are carried along (for example the parsed load date).
    """
    return (actions
            .where(F.col("session_id").isNotNull() & F.col("user_id").isNotNull())
            .select("session_id", "user_id",
                    parse_action_time("action_time").alias("ts"),
                    nonempty(F.col("search_keyword")).alias("keyword"),
                    "click_category_id", *extra))


def session_partial_aggs(keywords: bool = True, categories: bool = True) -> list[Column]:
    """Aggregates over ``session_actions`` rows that combine into a session's rollup.

    Every one is mergeable (min, max, count, set union), so groups can be
    aggregated per day and merged later without revisiting actions.  A set
    that no consumer needs can be left out (see ``empty_sets``).
    """
    aggs = [
        F.min(owner_key(F.col("ts"), F.col("user_id"))).alias("owner"),
        F.max("ts").alias("end_time"),
        F.count(F.lit(1)).alias("step_length"),
    ]
    if keywords:
        aggs.append(F.collect_set("keyword").alias("search_keywords"))
    if categories:
        aggs.append(F.collect_set("click_category_id").alias("click_category_ids"))
    return aggs


def empty_sets(df: DataFrame) -> DataFrame:
    """Add empty keyword and category sets where the partial aggregates left them out."""
    if "search_keywords" not in df.columns:
        df = df.withColumn("search_keywords", F.array().cast("array<string>"))
    if "click_category_ids" not in df.columns:
        df = df.withColumn("click_category_ids", F.array().cast("array<bigint>"))
    return df


def finish_session(df: DataFrame) -> DataFrame:
    """Session columns from merged partial aggregates (see ``session_partial_aggs``)."""
    start = F.col("owner.ts")
    return df.select(
        "session_id",
        F.col("owner.user_id").alias("user_id"),
        F.array_sort("search_keywords").alias("search_keywords"),
        F.array_sort("click_category_ids").alias("click_category_ids"),
        start.alias("start_time"),
        F.col("end_time"),
        seconds_between(start, F.col("end_time")).alias("visit_length"),
        F.col("step_length").cast("bigint").alias("step_length"),
    )


def session_rollup(actions: DataFrame) -> DataFrame:
    """One row per session: owner, keywords, clicked categories, start, end, duration and steps.

    * Rows with a null session or user id are dropped; all others count,
      exact repeats and rows with unparsed times included.
    * The owner is the user of the earliest parsed action; ties, and sessions
      without a parsed time, go to the smallest user id.
    * Keywords are the distinct non-empty search texts, exact, sorted by code
      point; categories are the distinct clicked ids, ascending.
    * ``visit_length`` is whole seconds from first to last parsed time, null
      when the session has none; ``step_length`` counts every row.
    """
    return finish_session(session_actions(actions).groupBy("session_id").agg(*session_partial_aggs()))


def session_owner(actions: DataFrame) -> DataFrame:
    """The single user each session belongs to."""
    return session_rollup(actions).select("session_id", "user_id")


def session_keywords(actions: DataFrame) -> DataFrame:
    """The distinct search keywords of each session."""
    return session_rollup(actions).select("session_id", "search_keywords")


def session_categories(actions: DataFrame) -> DataFrame:
    """The distinct clicked category ids of each session."""
    return session_rollup(actions).select("session_id", "click_category_ids")


def session_visit_length(actions: DataFrame) -> DataFrame:
    """Start, end and whole-second duration of each session."""
    return session_rollup(actions).select("session_id", "start_time", "end_time", "visit_length")


def session_step_length(actions: DataFrame) -> DataFrame:
    """The number of actions in each session."""
    return session_rollup(actions).select("session_id", "step_length")


def profile_side(users: DataFrame) -> DataFrame:
    """The profile columns a session join needs."""
    return users.select("user_id", *schemas.PROFILE_COLUMNS)


def join_session_user(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions with their owner's demographics, by an inner equi-join on ``user_id``.

    A session whose owner has no profile row drops out; an owner with k
    profile rows yields k rows.  No join hint is given: Spark broadcasts the
    profile side only when its measured size is under the broadcast
    threshold, and adaptive execution splits skewed user ids otherwise.
    """
    return sessions.join(profile_side(users), "user_id", "inner").select(*schemas.ENRICHED_SESSION_COLUMNS)


def session_table_build(actions: DataFrame, users: DataFrame) -> DataFrame:
    """The enriched session table: every session joined to its owner's profile rows."""
    return join_session_user(session_rollup(actions), users)


def project_session_profile(enriched: DataFrame) -> DataFrame:
    """The identifying, searched, clicked and demographic fields used for segment selection."""
    return enriched.select("session_id", "user_id", "search_keywords", "click_category_ids",
                           *schemas.PROFILE_COLUMNS)


def sessions_by_hour(sessions: DataFrame) -> DataFrame:
    """Number of sessions starting in each calendar hour ``yyyy-MM-dd_HH``."""
    return (sessions.where(F.col("start_time").isNotNull())
            .groupBy(hour_key("start_time").alias("date_hour"))
            .agg(F.count(F.lit(1)).alias("session_count")))


def start_date(sessions: DataFrame) -> Column:
    """Calendar day of a session's start, the partition key of the stored session table."""
    return F.to_date(F.col("start_time"))
