"""Accounts that belong together because they share sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.sources.checkpoints import stored


def connected_accounts(links: DataFrame) -> DataFrame:
    """Each linked account with the smallest one it is connected to: user_id and group_id.

    ``links`` has the columns ``high`` and ``low``, with ``high > low``. Each
    round first ties an account's larger neighbours to its smallest one, then
    its smaller ones. A chain of n links becomes a star in about log n rounds.
    Every round is written out, so a lost executor repeats only the latest.
    """
    links, before = stored(links, "account_links"), None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != before:
        before = now
        smallest = links.groupBy("high").agg(F.min("low").alias("root"))
        # Larger neighbours of an account go to its own smallest neighbour, or to itself where it has no smaller one.
        raised = (links.join(smallest.withColumnRenamed("high", "low"), "low", "left")
                  .select("high", F.coalesce("root", "low").alias("low")).distinct())
        smallest = raised.groupBy("high").agg(F.min("low").alias("root"))
        lowered = raised.join(smallest, "high").select(
            F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
        links = stored(lowered.where("high > low").distinct(), "account_links")
    return links.select(F.col("high").alias("user_id"), F.col("low").alias("group_id")).unionAll(
        links.select("low", "low").distinct())


def linked_accounts(actions: DataFrame) -> DataFrame:
    """Every user of the log with the group of accounts that share sessions, directly or through others.

    A group is named by its smallest user id. Each account of a session is
    linked to the session's smallest one only, so a session with many accounts
    adds as many links as it has accounts. Dates and times don't matter.
    """
    seen = stored(actions.where("session_id IS NOT NULL AND user_id IS NOT NULL").select("session_id", "user_id").distinct(),
                  "session_accounts")
    shared = seen.groupBy("session_id").agg(F.min("user_id").alias("low"), F.max("user_id").alias("last")).where("low < last")
    groups = connected_accounts(
        seen.join(shared, "session_id").where("user_id > low").select(F.col("user_id").alias("high"), "low").distinct())
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return seen.select("user_id").distinct().join(groups.join(sizes, "group_id"), "user_id", "left").select(
        "user_id", F.coalesce("group_id", "user_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"))
