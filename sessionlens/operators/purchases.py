"""What leads to orders and payments, and what is bought together.

All reports type the raw log as ``clean_actions`` does and reduce it to the
distinct moments, steps or products of each session before any join or window,
so repeated rows cost nothing further on. A session of any size is spread over
many tasks: by hour of its actions, by category, or by blocks of its products.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.functions.parsing import hour_number, parse_id_list
from sessionlens.operators.actions import clean_actions
from sessionlens.sources.checkpoints import stored

#: Most products of one basket that are paired in one group, about.
BASKET_BLOCK = 256


def _timed(actions: DataFrame) -> DataFrame:
    """Typed actions that have a session, a user and a time."""
    return clean_actions(actions).where("session_id IS NOT NULL AND user_id IS NOT NULL AND action_time IS NOT NULL")


@F.pandas_udf(T.StringType())
def _plain(text: pd.Series) -> pd.Series:
    """Lower case, composed characters, single spaces and none at the ends; null for null and blank text."""
    known = {t: " ".join(unicodedata.normalize("NFC", t.lower()).split()) or None for t in text.dropna().unique()}
    return pd.Series([known.get(t) for t in text], dtype=object)


def credited_searches(events: DataFrame) -> DataFrame:
    """Orders and payments per session and ``keyword``, the latest one at or before them; null if there is none.

    Keywords are carried along within each hour of a session, whose moments are
    then summed by keyword, and from hour to hour over these sums. So no window
    holds more than an hour of a session or its keywords of each hour.
    """
    moments = (events.withColumn("hour", hour_number("action_time")).repartition("session_id", "hour")
               .groupBy("session_id", "hour", "action_time")
               .agg(F.min("keyword").alias("keyword"), F.sum("orders").alias("orders"), F.sum("payments").alias("payments")))
    inside = Window.partitionBy("session_id", "hour").orderBy("action_time").rowsBetween(Window.unboundedPreceding, 0)
    hours = (moments.withColumn("keyword", F.last("keyword", ignorenulls=True).over(inside))
             .groupBy("session_id", "hour", "keyword")
             .agg(F.max("action_time").alias("until"), F.sum("orders").alias("orders"), F.sum("payments").alias("payments")))
    # Moments before the first search of their hour have no keyword yet; theirs is the last one of an earlier hour.
    so_far = Window.partitionBy("session_id").orderBy("until").rowsBetween(Window.unboundedPreceding, 0)
    return (hours.withColumn("keyword", F.last("keyword", ignorenulls=True).over(so_far))
            .where("orders > 0 OR payments > 0").select("session_id", "keyword", "orders", "payments"))


def search_attribution(actions: DataFrame) -> DataFrame:
    """Searches and sessions per keyword, and the orders and payments that followed a search for it.

    An order or payment is credited to its session's latest search at or
    before it; of several at that time, to the smallest keyword. Those without
    one are counted under a null keyword.
    """
    def holds_id(*lists: str) -> Column:
        return F.greatest(*[F.coalesce(F.size(c), F.lit(0)) for c in lists]) > 0

    rows = _timed(actions).select(
        "session_id", "action_time", "search_keyword",
        holds_id("order_category_ids", "order_product_ids").cast("long").alias("orders"),
        holds_id("pay_category_ids", "pay_product_ids").cast("long").alias("payments"))
    events = stored(
        rows.where("search_keyword IS NOT NULL OR orders > 0 OR payments > 0")
        .withColumn("keyword", _plain("search_keyword")).groupBy("session_id", "action_time", "keyword")
        .agg(F.count("*").alias("n"), F.sum("orders").alias("orders"), F.sum("payments").alias("payments")), "search_events")
    zero = F.lit(0).cast("long")
    searches = (events.where("keyword IS NOT NULL").groupBy("keyword", "session_id").agg(F.sum("n").alias("n"))
                .select("keyword", F.col("n").alias("search_count"), F.lit(1).cast("long").alias("session_count"),
                        zero.alias("order_count"), zero.alias("payment_count")))
    credited = credited_searches(events).select(
        "keyword", zero.alias("search_count"), zero.alias("session_count"),
        F.col("orders").alias("order_count"), F.col("payments").alias("payment_count"))
    counts = ["search_count", "session_count", "order_count", "payment_count"]
    return searches.unionByName(credited).groupBy("keyword").agg(*[F.sum(c).alias(c) for c in counts])


def category_funnel(actions: DataFrame) -> DataFrame:
    """Per clicked category: sessions that click it, then order it, then pay for it, and the shares that go on.

    Each step must come at or after the one before. An order before the first
    click of its category doesn't count.
    """
    none = F.lit(None).cast("timestamp_ntz")

    def steps(ids: Column, **times: Column) -> Column:
        clicked, ordered, paid = (times.get(step, none).alias(step) for step in ("clicked", "ordered", "paid"))
        return F.transform(ids, lambda c: F.struct(c.alias("category_id"), clicked, ordered, paid))

    at = F.col("action_time")
    rows = _timed(actions).select("session_id", F.inline(F.concat(*[F.coalesce(s, F.array()) for s in (
        steps(F.array_compact(F.array("click_category_id")), clicked=at), steps(F.col("order_category_ids"), ordered=at),
        steps(F.col("pay_category_ids"), paid=at))])))
    # Only the first click and the last payment matter, but every order may be the first after the click.
    moments = rows.groupBy("session_id", "category_id", "ordered").agg(F.min("clicked").alias("clicked"), F.max("paid").alias("paid"))
    pair = Window.partitionBy("session_id", "category_id")
    sessions = (moments.withColumn("clicked", F.min("clicked").over(pair)).where("clicked IS NOT NULL")
                .withColumn("paid", F.max("paid").over(pair))
                .groupBy("session_id", "category_id", "paid")
                .agg(F.min(F.when(F.col("ordered") >= F.col("clicked"), F.col("ordered"))).alias("ordered")))
    counts = sessions.groupBy("category_id").agg(
        F.count("*").alias("clicked_sessions"), F.count("ordered").alias("ordered_sessions"),
        F.count_if(F.col("paid") >= F.col("ordered")).alias("paid_sessions"))
    return counts.select("*", (F.col("ordered_sessions") / F.col("clicked_sessions")).alias("order_rate"),
                         (F.col("paid_sessions") / F.nullif("ordered_sessions", F.lit(0))).alias("pay_rate"))


def product_pairs(baskets: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """In how many baskets each two products lie together: a, b (a < b) and n; ``baskets`` has distinct session_id and product_id.

    A basket of more than ``block`` products is cut into parts by a hash, and
    every two parts meet in a group of their own.
    """
    sizes = baskets.groupBy("session_id").agg(F.ceil(F.count("*") / block).alias("parts"), F.count("*").alias("size"))
    cut = baskets.join(sizes.where("size > 1"), "session_id").withColumn(
        "part", F.pmod(F.xxhash64("product_id"), F.col("parts")))
    # A product goes to the group of its part with each part, itself included.
    met = cut.select("session_id", "product_id", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    groups = met.groupBy("session_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).agg(
        F.collect_list(F.when(F.col("part") <= F.col("other"), F.col("product_id"))).alias("left"),
        F.collect_list(F.when(F.col("part") >= F.col("other"), F.col("product_id"))).alias("right"))
    pairs = groups.select("low", "high", F.explode("left").alias("x"), "right").select(
        "low", "high", "x", F.explode("right").alias("y")).where("low < high OR x < y")
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("*").alias("n"))


def bought_together(actions: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` others most often paid for in the same session, ties to the smaller id.

    ``confidence`` is the share of the product's baskets that hold the other.
    """
    baskets = stored(clean_actions(actions).where("session_id IS NOT NULL AND user_id IS NOT NULL")
                     .select("session_id", F.explode("pay_product_ids").alias("product_id")).distinct(), "baskets")
    pairs = product_pairs(baskets)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id"), F.col("n").alias("basket_count")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"), F.col("n").alias("basket_count")))).alias("pair")).select("pair.*")
    best = Window.partitionBy("product_id").orderBy(F.desc("basket_count"), "other_product_id")
    held = baskets.groupBy("product_id").agg(F.count("*").alias("baskets"))
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(held, "product_id")
            .select("product_id", "rank", "other_product_id", "basket_count",
                    (F.col("basket_count") / F.col("baskets")).alias("confidence")))


def city_top_products(actions: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Per city, the ``k`` products that most of its users paid for, ties to the smaller id.

    Cities are compared in plain form. A user with several profiles belongs to
    each of their cities. ``reach`` is the share of the city's buyers of any
    product who bought this one.
    """
    lists = actions.where("user_id IS NOT NULL").select("user_id", parse_id_list("pay_product_ids").alias("ids")).where(F.size("ids") > 0)
    # Beside its products, each buyer has one row without a product, which counts the buyers.
    bought = lists.select("user_id", F.explode(F.array_append("ids", F.lit(None))).alias("product_id")).distinct()
    cities = users.select("user_id", _plain("city").alias("city")).where("city IS NOT NULL").distinct()
    counts = stored(bought.join(cities, "user_id").groupBy("city", "product_id").agg(F.count("*").alias("buyer_count")), "city_buyers")
    totals = counts.where("product_id IS NULL").select("city", F.col("buyer_count").alias("buyers"))
    best = Window.partitionBy("city").orderBy(F.desc("buyer_count"), "product_id")
    return (counts.where("product_id IS NOT NULL").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(totals, "city").select("city", "rank", "product_id", "buyer_count", (F.col("buyer_count") / F.col("buyers")).alias("reach")))
