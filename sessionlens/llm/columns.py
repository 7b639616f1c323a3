"""Keeping the columns of a table apart from those that an operator adds for its own work."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

#: Columns that operators read or write under their own names.
KNOWN = ("doc_id", "text", "n_chars")


def any_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets an operator that returns rows of its first argument take further columns of any name, and gives them back."""
    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        names = docs.columns
        neutral = [c if c in KNOWN else f"column {i}" for i, c in enumerate(names)]
        return operator(docs.toDF(*neutral), *args, **options).toDF(*names)
    return run
