"""Segment filters over the enriched session table.

Each filter has two forms.  With literal parameters (one known task) the
predicate is a constant expression Catalyst folds and pushes down; an absent
parameter adds no predicate at all.  With column parameters (many tasks
joined beside the sessions) the same rule is evaluated per row, an absent
parameter being a null column.  Matching is exact: case, white space and
Unicode form matter.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SegmentParams:
    """Filter parameters of one task; ``None`` means the filter is absent."""

    start_age: int | None = None
    end_age: int | None = None
    professionals: Sequence[str] | None = None
    cities: Sequence[str] | None = None
    sexes: Sequence[str] | None = None
    keywords: Sequence[str] | None = None
    category_ids: Sequence[int] | None = None

    @classmethod
    def from_row(cls, row) -> "SegmentParams":
        d = row.asDict()
        return cls(**{f.name: d.get(f.name) for f in fields(cls)})


# --- literal parameters ------------------------------------------------------

def age_range_predicate(start_age: int | None, end_age: int | None, age_col: str = "age") -> Column | None:
    """Inclusive age range, only when both bounds are given; a null age fails."""
    if start_age is None or end_age is None:
        return None
    return F.col(age_col).between(F.lit(int(start_age)), F.lit(int(end_age)))


def in_list_predicate(col_name: str, values: Sequence[str] | None) -> Column | None:
    """Whole-value membership in ``values``; an empty present list keeps nothing."""
    if values is None:
        return None
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(col_name).isin(values)


def overlap_predicate(array_col: str, values: Sequence | None, element_type: str) -> Column | None:
    """The session's array shares at least one item with ``values``."""
    if values is None:
        return None
    values = list(values)
    if not values:
        return F.lit(False)
    wanted = F.array(*[F.lit(v).cast(element_type) for v in values])
    return F.coalesce(F.arrays_overlap(F.col(array_col), wanted), F.lit(False))


def equal_predicate(field: str, value) -> Column | None:
    """Whole-value equality of one field (age compared as an integer); absent value passes all."""
    if value is None:
        return None
    if field == "age":
        return F.col("age") == F.lit(str(value)).try_cast("int")
    if field not in ("professional", "city", "sex"):
        raise ValueError(f"filter_equal supports professional, city, sex and age, not {field!r}")
    return F.col(field) == F.lit(str(value))


def _apply(df: DataFrame, pred: Column | None) -> DataFrame:
    return df if pred is None else df.where(pred)


def filter_age_range(df: DataFrame, start_age: int | None, end_age: int | None) -> DataFrame:
    """Sessions whose owner's age is in ``[start_age, end_age]``; all rows when a bound is absent."""
    return _apply(df, age_range_predicate(start_age, end_age))


def filter_professionals(df: DataFrame, professionals: Sequence[str] | None) -> DataFrame:
    """Sessions whose owner's profession is one of ``professionals``."""
    return _apply(df, in_list_predicate("professional", professionals))


def filter_cities(df: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    """Sessions whose owner's city is one of ``cities``."""
    return _apply(df, in_list_predicate("city", cities))


def filter_sex(df: DataFrame, sexes: Sequence[str] | None) -> DataFrame:
    """Sessions whose owner's sex is one of ``sexes``."""
    return _apply(df, in_list_predicate("sex", sexes))


def filter_keywords(df: DataFrame, keywords: Sequence[str] | None) -> DataFrame:
    """Whole sessions that searched at least one of ``keywords`` exactly."""
    return _apply(df, overlap_predicate("search_keywords", keywords, "string"))


def filter_categories(df: DataFrame, category_ids: Sequence[int] | None) -> DataFrame:
    """Whole sessions that clicked at least one of ``category_ids``."""
    return _apply(df, overlap_predicate("click_category_ids", category_ids, "bigint"))


def filter_equal(df: DataFrame, field: str, value) -> DataFrame:
    """Sessions whose ``field`` equals ``value``; all rows when ``value`` is absent."""
    return _apply(df, equal_predicate(field, value))


def segment_predicate(params: SegmentParams) -> Column | None:
    """AND of every present filter of ``params``; None when no filter is present."""
    preds = [
        age_range_predicate(params.start_age, params.end_age),
        in_list_predicate("professional", params.professionals),
        in_list_predicate("city", params.cities),
        in_list_predicate("sex", params.sexes),
        overlap_predicate("search_keywords", params.keywords, "string"),
        overlap_predicate("click_category_ids", params.category_ids, "bigint"),
    ]
    preds = [p for p in preds if p is not None]
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def filter_segment(df: DataFrame, params: SegmentParams) -> DataFrame:
    """Rows passing every present filter of ``params``, unchanged; the input when none is present."""
    return _apply(df, segment_predicate(params))


# --- column parameters -------------------------------------------------------

def segment_predicate_columns(prefix: str = "") -> Column:
    """The segment rule with parameters read from columns ``<prefix>start_age`` ... ``<prefix>category_ids``.

    Used after joining decoded tasks beside sessions; a null parameter column
    means the filter is absent for that row's task.
    """
    def p(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    age_ok = (p("start_age").isNull() | p("end_age").isNull()
              | F.coalesce(F.col("age").between(p("start_age"), p("end_age")), F.lit(False)))

    def member(value_col: str, list_name: str) -> Column:
        return p(list_name).isNull() | F.coalesce(F.array_contains(p(list_name), F.col(value_col)), F.lit(False))

    def overlap(array_col: str, list_name: str) -> Column:
        return p(list_name).isNull() | F.coalesce(F.arrays_overlap(F.col(array_col), p(list_name)), F.lit(False))

    return (age_ok & member("professional", "professionals") & member("city", "cities")
            & member("sex", "sexes") & overlap("search_keywords", "keywords")
            & overlap("click_category_ids", "category_ids"))
