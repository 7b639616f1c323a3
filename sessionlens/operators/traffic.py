"""How busy users, the site and its paths are.

One user or session can hold a large share of the log. So moments and pages
are ordered within single hours, and what one hour needs from its neighbours
is handed over in small pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens import schemas
from sessionlens.functions.parsing import hour_key, hour_number, parse_action_time, seconds_between
from sessionlens.sources.checkpoints import stored

#: Stands for a missing time in the log.
PLACEHOLDER_TIME = "1970-01-01 00:00:00"

#: Most pages in a path.
LONGEST_PATH = 4


def _known_time() -> Column:
    return F.col("ts") != F.lit(PLACEHOLDER_TIME).cast("timestamp_ntz")


def row_digest(columns: list[str]) -> list[Column]:
    """Two hashes of a row, 128 bits in all, that also tell which columns are null; they stand for wide rows in a shuffle."""
    nulls = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(*columns, *nulls).alias("digest"), F.xxhash64(*nulls, *reversed(columns)).alias("check")]


def peak_action_rates(actions: DataFrame, seconds: int = 60) -> DataFrame:
    """Per user: distinct actions, the most of them within ``seconds`` (an hour at most), and when that stretch first starts.

    A stretch starts at one of the user's actions. Actions are counted per
    second, and those early in an hour are also shown to the hour before it.
    """
    epoch = F.lit(PLACEHOLDER_TIME).cast("timestamp_ntz")
    counts = (actions.withColumn("ts", parse_action_time("action_time")).where("user_id IS NOT NULL").where(_known_time())
              .select("user_id", seconds_between(epoch, "ts").alias("second"), *row_digest(schemas.ACTION_COLUMNS)).distinct()
              .groupBy("user_id", "second").agg(F.count("*").alias("n")))
    hour = F.expr("(second - pmod(second, 3600)) DIV 3600")
    early = F.pmod("second", F.lit(3600)) < seconds - 1
    spread = counts.select("*", F.explode(F.when(early, F.array(hour, hour - 1)).otherwise(F.array(hour))).alias("hour"))
    ahead = Window.partitionBy("user_id", "hour").orderBy("second").rangeBetween(0, seconds - 1)
    own = spread.withColumn("within", F.sum("n").over(ahead)).where(F.col("hour") == hour)
    return (own.groupBy("user_id").agg(F.sum("n").alias("action_count"), F.min(F.struct(-F.col("within"), "second")).alias("peak"))
            .select("user_id", "action_count", (-F.col("peak.col1")).alias("peak_actions"),
                    (epoch + F.make_dt_interval(secs=F.col("peak.second"))).alias("peak_start")))


def concurrent_sessions(actions: DataFrame) -> DataFrame:
    """Per hour in which a session starts: the most sessions open in one second, and the first such second.

    A session is open from its first to its last action, both included.
    Openings and closings are added up per second, then per hour.
    """
    sessions = (actions.where("session_id IS NOT NULL AND user_id IS NOT NULL")
                .select("session_id", parse_action_time("action_time").alias("ts")).where(_known_time())
                .groupBy("session_id").agg(F.min("ts").alias("start"), F.max("ts").alias("end")))

    def change(ts: Column, by: int, starts: bool) -> Column:
        return F.struct(ts.alias("ts"), F.lit(by).cast("long").alias("change"), F.lit(starts).alias("starts"))

    start = F.col("start")
    full_hour = start - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(start), F.second(start))
    closed = F.col("end") + F.make_dt_interval(secs=F.lit(1))
    moments = stored(
        sessions.select(F.inline(F.array(change(start, 1, True), change(full_hour, 0, True), change(closed, -1, False))))
        .groupBy("ts").agg(F.sum("change").alias("change"), F.max("starts").alias("starts"))
        .withColumn("hour", hour_number("ts")), "session_moments")
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # one row per hour of the calendar
    hours = (moments.groupBy("hour").agg(F.sum("change").alias("change"), F.max("starts").alias("starts"))
             .withColumn("carried", F.coalesce(F.sum("change").over(earlier), F.lit(0))).where("starts").select("hour", "carried"))
    so_far = Window.partitionBy("hour").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    return (moments.withColumn("change", F.sum("change").over(so_far)).join(hours, "hour")
            .groupBy("hour").agg(F.min(F.struct((-F.col("carried") - F.col("change")).alias("closed"), "ts")).alias("peak"))
            .select(hour_key("peak.ts").alias("date_hour"), (-F.col("peak.closed")).alias("peak_sessions"),
                    F.col("peak.ts").alias("peak_time")))


def session_visits(actions: DataFrame) -> DataFrame:
    """The pages that each session visits in each hour, in order, and up to three that ``follow`` in later hours.

    Actions are ordered by time and page; neighbours on one page are one visit,
    which belongs to the hour in which it begins. ``alone`` marks a session
    whose visits all begin in one hour.
    """
    second = (F.minute("ts") * 60 + F.second("ts")).alias("second")
    moments = F.array_sort(F.collect_set(F.struct(second, "page_id")))
    hours = stored(
        actions.where("session_id IS NOT NULL AND user_id IS NOT NULL AND page_id IS NOT NULL")
        .select("session_id", "page_id", parse_action_time("action_time").alias("ts")).where("ts IS NOT NULL")
        .groupBy("session_id", hour_number("ts").alias("hour")).agg(moments.alias("moments"))
        .select("session_id", "hour", F.col("moments.page_id").alias("seen"))
        .select("session_id", "hour", F.filter("seen", lambda p, i: (i == 0) | (p != F.get("seen", i - 1))).alias("pages")), "visits")
    in_order = Window.partitionBy("session_id").orderBy("hour")
    edges = hours.select("session_id", "hour", F.slice("pages", 1, LONGEST_PATH).alias("first"), F.element_at("pages", -1).alias("last"))
    continued = F.coalesce(F.lag("last").over(in_order) == F.get("first", F.lit(0)), F.lit(False))
    edges = edges.withColumn("continued", continued).withColumn(
        "first", F.slice("first", F.when(F.col("continued"), 2).otherwise(1), F.lit(LONGEST_PATH - 1))).where(F.size("first") > 0)
    later = F.concat(*[F.coalesce(F.lead("first", i).over(in_order), F.array()) for i in range(1, LONGEST_PATH)])
    alone = F.lag("hour").over(in_order).isNull() & F.lead("hour").over(in_order).isNull()
    follow = edges.select("session_id", "hour", "continued", F.slice(later, 1, LONGEST_PATH - 1).alias("follow"), alone.alias("alone"))
    return hours.join(follow, ["session_id", "hour"]).select(
        "session_id", F.when(F.col("continued"), F.slice("pages", F.lit(2), F.size("pages"))).otherwise(F.col("pages")).alias("pages"), "follow", "alone")


def common_page_paths(actions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` paths of two, three and four successive visits that most sessions contain; ties to the smaller page ids."""
    visits = session_visits(actions).select("session_id", "alone", F.size("pages").alias("n"), F.concat("pages", "follow").alias("pages"))
    paths = F.flatten(F.transform(F.sequence(F.lit(1), "n"), lambda i: F.array(
        *[F.slice("pages", i, F.lit(length)) for length in range(2, LONGEST_PATH + 1)])))
    # Near the end of a session the longer slices come out short, and repeat the shorter ones.
    found = visits.select("session_id", "alone", F.explode(F.array_distinct(paths)).alias("pages")).where(F.size("pages") > 1)
    # Only a session with visits in several hours can have a path in two rows; the others needn't be compared.
    found = found.where("alone").select("pages").unionAll(
        found.where("NOT alone").select("session_id", "pages").distinct().select("pages"))
    best = Window.partitionBy("path_length").orderBy(F.desc("session_count"), "pages")
    return (found.groupBy("pages").agg(F.count("*").alias("session_count")).withColumn("path_length", F.size("pages"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("path_length", "rank", "pages", "session_count"))
