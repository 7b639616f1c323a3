"""Legacy packed session records: ``key=value`` items joined by ``|``.

Import reads the first occurrence of each key; patching replaces the value of
the first item with a patched key and never adds a key; export writes the
enriched session table in the legacy layout.  All three are projections and
one join, evaluated with array functions in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Legacy keys and the columns they map to, in export order.
PACKED_FIELDS = [
    ("sessionid", "session_id"),
    ("searchKeywords", "search_keywords"),
    ("clickCategoryIds", "click_category_ids"),
    ("visitLength", "visit_length"),
    ("stepLength", "step_length"),
    ("age", "age"),
    ("professional", "professional"),
    ("city", "city"),
    ("sex", "sex"),
]


def _items(packed: Column) -> Column:
    """All ``|``-separated items, empty ones (a trailing ``|``) included."""
    return F.split(packed, "[|]", -1)


def _key(item: Column) -> Column:
    """Text before the first ``=``; the whole item when it has none."""
    return F.substring_index(item, "=", 1)


def _pairs(packed: Column) -> Column:
    """``(k, v)`` structs of the items that hold an ``=``, in record order."""
    with_eq = F.filter(_items(packed), lambda x: F.instr(x, "=") > 0)
    return F.transform(with_eq, lambda x: F.struct(_key(x).alias("k"), F.substr(x, F.instr(x, "=") + 1).alias("v")))


def packed_field(pairs: Column, key: str) -> Column:
    """Value of the first item with ``key``; null when the key is missing."""
    return F.get(F.filter(pairs, lambda e: e["k"] == F.lit(key)), 0)["v"]


def packed_records_import(records: DataFrame) -> DataFrame:
    """One column per legacy field, text unchanged; null for a missing key or a null record."""
    pairs = _pairs(F.col("packed"))
    staged = records.select("record_id", "exported_at", pairs.alias("_pairs"))
    return staged.select("record_id", "exported_at",
                         *[packed_field(F.col("_pairs"), k).alias(c) for k, c in PACKED_FIELDS])


def winning_patches(patches: DataFrame) -> DataFrame:
    """Per record, a map field -> value of its winning patches.

    Patches with a null value are discarded; per (record, field) the latest
    ``patched_at`` wins, ties to the largest ``patch_id``.
    """
    best = (patches.where(F.col("value").isNotNull())
            .groupBy("record_id", "field")
            .agg(F.max_by("value", F.struct("patched_at", "patch_id")).alias("value")))
    return best.groupBy("record_id").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("patch"))


def apply_patches(packed: Column, patch: Column) -> Column:
    """``packed`` with the first item of each patched key given the patch value.

    Keys, other items, their order and separators stay as they were; a field
    that is no key of the record changes nothing.
    """
    items = _items(packed)
    keys = F.transform(items, _key)

    def patched(item: Column, i: Column) -> Column:
        k = _key(item)
        first = F.array_position(keys, k) == (i + 1)
        return F.when(first & F.map_contains_key(patch, k), F.concat(k, F.lit("="), F.element_at(patch, k))
                      ).otherwise(item)

    return F.when(packed.isNull() | patch.isNull(), packed).otherwise(
        F.array_join(F.transform(items, patched), "|"))


def packed_records_patch(records: DataFrame, patches: DataFrame) -> DataFrame:
    """One row per record: ``record_id`` and its text after all winning patches.

    Records without effective patches come back byte for byte; patches to
    unknown records are ignored (left join from the records).
    """
    joined = records.select("record_id", "packed").join(winning_patches(patches), "record_id", "left")
    return joined.select("record_id", apply_patches(F.col("packed"), F.col("patch")).alias("packed"))


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def packed_records_export(enriched: DataFrame) -> DataFrame:
    """Enriched sessions as legacy records, keys in fixed order, no trailing ``|``.

    Null values and empty arrays give empty values; text is not escaped.
    """
    values = {
        "session_id": _text(F.col("session_id")),
        "search_keywords": _text(F.array_join("search_keywords", ",")),
        "click_category_ids": _text(F.array_join(F.transform("click_category_ids", lambda x: x.cast("string")), ",")),
    }
    parts = []
    for key, col in PACKED_FIELDS:
        parts.append(F.concat(F.lit(f"{key}="), values.get(col, _text(F.col(col)))))
    return enriched.select("session_id", F.concat_ws("|", *parts).alias("packed"))
