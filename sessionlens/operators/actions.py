"""Operators on the raw action log: date ranges, typing, quarantine and time slices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens import schemas
from sessionlens.functions.parsing import (
    id_list_has_bad_item, nonempty, parse_action_time, parse_date, parse_id_list,
)


def _as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def load_date_in_range(start_date, end_date, date_col: str = "date") -> Column:
    """Predicate: the load-date text is a valid ``yyyy-MM-dd`` day within ``[start_date, end_date]``.

    The text comparison comes first so that Parquet can skip row groups by
    their min/max statistics; for valid ``yyyy-MM-dd`` text, text order is
    date order.  The strict parse then rejects malformed text in the range.
    """
    lo, hi = _as_date(start_date), _as_date(end_date)
    c = F.col(date_col)
    text_range = (c >= F.lit(lo.isoformat())) & (c <= F.lit(hi.isoformat()))
    return text_range & parse_date(c).isNotNull()


def filter_date_range(actions: DataFrame, start_date, end_date) -> DataFrame:
    """Actions filed under a load date in ``[start_date, end_date]``, unchanged, repeats kept.

    Only the load date decides; the action time is not consulted, so a session
    crossing the range edge keeps only its rows inside.  A reversed range
    returns no rows.
    """
    if _as_date(end_date) < _as_date(start_date):
        return actions.where(F.lit(False))
    return actions.where(load_date_in_range(start_date, end_date))


def clean_actions(actions: DataFrame) -> DataFrame:
    """Type the raw log: real dates and times, empty keywords as null, id lists as ``array<bigint>``.

    One output row per input row; text that does not parse becomes null.
    """
    return actions.select(
        parse_date("date").alias("date"),
        "user_id", "session_id", "page_id",
        parse_action_time("action_time").alias("action_time"),
        nonempty(F.col("search_keyword")).alias("search_keyword"),
        "click_category_id", "click_product_id",
        *[parse_id_list(c).alias(c) for c in schemas.ID_LIST_COLUMNS],
    )


def split_actions(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw log into typed usable rows and quarantined raw rows.

    A row is quarantined when its date, session id, user id or action time is
    missing or does not parse, or when an id list holds an item that is not a
    base-10 integer.  Quarantined rows keep their raw values and gain a
    ``reason``.  Each row is typed once: the reason is read off the typed
    values, and both outputs come from that one projection.
    """
    typed = [
        parse_date("date").alias("t_date"),
        parse_action_time("action_time").alias("t_action_time"),
        nonempty(F.col("search_keyword")).alias("t_search_keyword"),
    ] + [parse_id_list(c).alias(f"t_{c}") for c in schemas.ID_LIST_COLUMNS]
    staged = actions.select(*schemas.ACTION_COLUMNS, *typed)
    reason = (F.when(F.col("t_date").isNull(), F.lit("bad_date"))
              .when(F.col("session_id").isNull(), F.lit("missing_session_id"))
              .when(F.col("user_id").isNull(), F.lit("missing_user_id"))
              .when(F.col("t_action_time").isNull(), F.lit("bad_action_time")))
    for c in schemas.ID_LIST_COLUMNS:
        reason = reason.when(id_list_has_bad_item(c), F.lit(f"bad_{c}"))
    tagged = staged.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).select(
        F.col("t_date").alias("date"), "user_id", "session_id", "page_id",
        F.col("t_action_time").alias("action_time"), F.col("t_search_keyword").alias("search_keyword"),
        "click_category_id", "click_product_id", *[F.col(f"t_{c}").alias(c) for c in schemas.ID_LIST_COLUMNS])
    bad = tagged.where(F.col("reason").isNotNull()).select(*schemas.ACTION_COLUMNS, "reason")
    return good, bad


def ingest_actions(actions: DataFrame) -> DataFrame:
    """The typed, usable rows of the raw log (see ``split_actions``)."""
    return split_actions(actions)[0]


def _day_text(instant: Column) -> Column:
    """The day of ``instant`` as text. A usable time starts with its day, so comparing the two reaches the scan."""
    return F.least(instant.cast("date"), F.lit("9999-12-31").cast("date")).cast("string")


def actions_before(actions: DataFrame, instant) -> DataFrame:
    """Raw actions whose parsed action time is strictly before ``instant`` (zoneless)."""
    instant = F.lit(instant).cast("timestamp_ntz")
    not_later = F.col("action_time") < F.concat(_day_text(instant), F.lit("!"))  # the sign after the space
    return actions.where(not_later & (parse_action_time("action_time") < instant))


def actions_after(actions: DataFrame, instant) -> DataFrame:
    """Raw actions whose parsed action time is strictly after ``instant`` (zoneless)."""
    instant = F.lit(instant).cast("timestamp_ntz")
    return actions.where((F.col("action_time") >= _day_text(instant)) & (parse_action_time("action_time") > instant))


def actions_today_yesterday(actions: DataFrame, as_of=None) -> DataFrame:
    """Raw actions filed under ``as_of`` or the day before; ``as_of`` defaults to today's date.

    The default is ``current_date()``, evaluated once per query.
    """
    day = F.current_date() if as_of is None else F.lit(_as_date(as_of))
    # A valid date has only this text, so the comparison reaches the scan.
    return actions.where(F.col("date").isin(day.cast("string"), F.date_sub(day, 1).cast("string")))
