import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionlens.functions.buckets import STEP_BUCKETS, VISIT_BUCKETS, bucket_label, half_up_ratio
from sessionlens.functions.parsing import (
    hour_key, id_list_has_bad_item, parse_action_time, parse_date, parse_id_list, split_list,
)


def _one(spark, expr, value, type_name="string"):
    return spark.createDataFrame([(value,)], f"v {type_name}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2026-03-01 7:05:09", dt.datetime(2026, 3, 1, 7, 5, 9)),
    ("2026-03-01 07:05:09", dt.datetime(2026, 3, 1, 7, 5, 9)),
    ("2026-03-01 23:59:59", dt.datetime(2026, 3, 1, 23, 59, 59)),
    ("1970-01-01 0:00:00", dt.datetime(1970, 1, 1, 0, 0, 0)),
    ("2026-03-01 24:00:00", None),
    ("2026-02-30 1:00:00", None),
    ("2026/03/01 1:00:00", None),
    ("2026-03-01T01:00:00", None),
    ("2026-03-01 007:05:09", None),
    ("2026-03-01 7:5:09", None),
    ("02026-03-01 7:05:09", None),
    ("2026-03-01 7:05:09 ", None),
    ("2026-03-01 7:05:60", None),
    ("null", None),
    ("", None),
    (None, None),
])
def test_parse_action_time(spark, text, expected):
    assert _one(spark, parse_action_time, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2026-03-01", dt.date(2026, 3, 1)),
    ("2026-3-1", None),
    ("2026-02-30", None),
    ("20260301", None),
    ("2026-03-01 ", None),
    ("02026-03-01", None),
    (None, None),
])
def test_parse_date(spark, text, expected):
    assert _one(spark, parse_date, text) == expected


@pytest.mark.parametrize("text,expected,bad", [
    (",1,,2,", [1, 2], False),
    ("12, 45", [12, 45], False),
    (" 7 ,8", [7, 8], False),
    ("3,3,1", [3, 3, 1], False),
    ("n/a", [], True),
    ("4,x,5", [4, 5], True),
    ("", None, False),
    (None, None, False),
])
def test_id_lists(spark, text, expected, bad):
    assert _one(spark, parse_id_list, text) == expected
    assert _one(spark, id_list_has_bad_item, text) is bad


def test_split_list_keeps_items_exactly(spark):
    assert _one(spark, split_list, " a,b ,,c") == [" a", "b ", "c"]


def test_hour_key_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2026, 3, 8, 2, 30, 0)
        key = spark.createDataFrame([(ts,)], "t timestamp_ntz").select(hour_key("t").alias("k")).first()["k"]
        assert key == "2026-03-08_02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("n,d,expected", [(29, 200, 0.15), (3, 200, 0.02), (1, 8, 0.13), (0, 5, 0.0),
                                          (5, 5, 1.0), (1, 3, 0.33), (2, 3, 0.67), (0, 0, None)])
def test_half_up_ratio(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n bigint, d bigint")
    assert df.select(half_up_ratio("n", "d").alias("r")).first()["r"] == expected


@pytest.mark.parametrize("seconds,label", [
    (0, None), (1, "1s_3s"), (3, "1s_3s"), (4, "4s_6s"), (6, "4s_6s"), (7, "7s_9s"), (9, "7s_9s"),
    (10, "10s_30s"), (30, "10s_30s"), (31, "30s_60s"), (60, "30s_60s"), (61, "1m_3m"), (180, "1m_3m"),
    (181, "3m_10m"), (600, "3m_10m"), (601, "10m_30m"), (1800, "10m_30m"), (1801, "30m"), (None, None),
])
def test_visit_bucket_edges(spark, seconds, label):
    df = spark.createDataFrame([(seconds,)], "v bigint")
    assert df.select(bucket_label(F.col("v"), VISIT_BUCKETS).alias("b")).first()["b"] == label


@pytest.mark.parametrize("steps,label", [
    (1, "1_3"), (3, "1_3"), (4, "4_6"), (6, "4_6"), (7, "7_9"), (9, "7_9"), (10, "10_30"), (30, "10_30"),
    (31, "30_60"), (60, "30_60"), (61, "60"), (5000, "60"),
])
def test_step_bucket_edges(spark, steps, label):
    df = spark.createDataFrame([(steps,)], "v bigint")
    assert df.select(bucket_label(F.col("v"), STEP_BUCKETS).alias("b")).first()["b"] == label


def _brute_time(text):
    import re
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})", text or "")
    if not m:
        return None
    y, mo, d, h, mi, s = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def _brute_date(text):
    import re
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or ""):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def test_parsers_match_calendar_rules_on_random_text(spark):
    import random
    rng = random.Random(11)

    def field(width, hi, lo=0):
        n = rng.randint(lo, hi)
        return str(n).zfill(width) if rng.random() < 0.9 else str(n)

    samples = []
    for _ in range(3000):
        # Years start at 1: Python's datetime cannot hold the year 0 that Spark's calendar has.
        date = f"{field(4, 2100, 1)}-{field(2, 13)}-{field(2, 32)}"
        time = f"{rng.randint(0, 25)}:{field(2, 61)}:{field(2, 61)}"
        if rng.random() < 0.3:
            time = time.zfill(8)
        text = f"{date} {time}" if rng.random() < 0.8 else date
        if rng.random() < 0.05:
            text = text + rng.choice([" ", "x", ".0"])
        samples.append(text)
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = df.select("v", parse_action_time("v").alias("t"), parse_date("v").alias("d")).collect()
    for r in got:
        assert r["t"] == _brute_time(r["v"]), r["v"]
        assert r["d"] == _brute_date(r["v"]), r["v"]
