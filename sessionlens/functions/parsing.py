"""Strict parsing of the raw action log's text columns into typed columns.

All parsers are Column expressions evaluated in the JVM.  None of them
depends on the session time zone: times are parsed straight to
``timestamp_ntz`` and differences are taken between zoneless values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, as $ would also match before a final line break.
# Load dates are exactly four-digit year, two-digit month and two-digit day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Action times: date, a one- or two-digit hour, two-digit minute and second.
ACTION_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"

# A base-10 integer item of an id list, after trimming.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """Text in exactly ``yyyy-MM-dd`` form on a real calendar day, else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_action_time(c: str | Column) -> Column:
    """Text ``yyyy-MM-dd H:mm:ss`` (hour 0-23, padded or not) as a zoneless timestamp.

    One regular expression checks the layout; a one-digit hour is padded and
    the text cast to ``timestamp_ntz``, which rejects impossible calendar
    dates and hour 24.  Other layouts, empty text and null give null.
    """
    c = _col(c)
    padded = F.when(F.substring(c, 13, 1) == F.lit(":"),
                    F.concat(F.substring(c, 1, 11), F.lit("0"), F.substring(c, 12, 8))).otherwise(c)
    return F.when(c.rlike(ACTION_TIME_PATTERN), padded.try_cast("timestamp_ntz"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (zoneless, so no DST shifts)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def hour_key(ts: str | Column) -> Column:
    """``yyyy-MM-dd_HH`` of a zoneless timestamp with a zero-padded 24-hour hour.

    Built from the calendar fields so that the session time zone cannot move
    the hour.
    """
    ts = _col(ts)
    return F.format_string("%04d-%02d-%02d_%02d", F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts))


def hour_number(ts: str | Column) -> Column:
    """Whole hours from 1970 to a zoneless timestamp."""
    ts = _col(ts)
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def _items(c: Column) -> Column:
    """Comma-separated items with surrounding white space removed, empty items dropped."""
    trimmed = F.transform(F.split(c, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.filter(trimmed, lambda x: x != F.lit(""))


def _is_long(x: Column) -> Column:
    return x.rlike(INTEGER_PATTERN) & x.try_cast("bigint").isNotNull()


def parse_id_list(c: str | Column) -> Column:
    """Comma-separated ids as ``array<bigint>``.

    Null or empty text gives null.  Items are trimmed; empty items and items
    that are not base-10 integers are dropped; order and repeats are kept
    (``',1,,2,'`` gives ``[1, 2]``).
    """
    c = _col(c)
    items = F.filter(_items(c), _is_long)
    return F.when(c.isNotNull() & (c != F.lit("")), F.transform(items, lambda x: x.cast("bigint")))


def id_list_has_bad_item(c: str | Column) -> Column:
    """True when a trimmed, non-empty item of the list is not a base-10 integer."""
    c = _col(c)
    return F.coalesce(F.exists(_items(c), lambda x: ~_is_long(x)), F.lit(False))


def split_list(c: str | Column) -> Column:
    """Comma-separated text items, kept exactly (no trimming), empty items dropped."""
    return F.filter(F.split(_col(c), ","), lambda x: x != F.lit(""))


def nonempty(c: str | Column) -> Column:
    """The text, or null when it is empty."""
    c = _col(c)
    return F.when(c != F.lit(""), c)
