import datetime as dt

from pyspark.sql import functions as F

from sessionlens import schemas
from sessionlens.operators.records import packed_records_export, packed_records_import, packed_records_patch

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)

# Made-up legacy records: trailing pipe, empty value, '=' and '-' in values, a repeated key, null.
RECORDS = [
    (1, "sessionid=abc|searchKeywords=a,b|clickCategoryIds=1,2|visitLength=10|stepLength=3|age=30|"
        "professional=nurse|city=X|sex=male", T0),
    (2, "sessionid=def|searchKeywords=|note=x=y-z|city=A|city=B|", T0),
    (3, "sessionid=ghi|novalue|age=", T0),
    (4, None, T0),
]


def _records(spark):
    return spark.createDataFrame(RECORDS, schemas.PACKED_SCHEMA)


def test_import_first_occurrence_and_missing_keys(spark):
    out = {r["record_id"]: r for r in packed_records_import(_records(spark)).collect()}
    assert out[1]["session_id"] == "abc" and out[1]["click_category_ids"] == "1,2" and out[1]["age"] == "30"
    assert out[2]["search_keywords"] == "" and out[2]["city"] == "A" and out[2]["age"] is None
    assert out[3]["age"] == "" and out[3]["sex"] is None
    assert out[4]["session_id"] is None


def test_patch_replaces_existing_first_key_only(spark):
    patches = spark.createDataFrame([
        (10, 2, "city", "C=1", T0),
        (11, 2, "city", "D", T0 + dt.timedelta(hours=1)),
        (12, 2, "city", "E", T0 + dt.timedelta(hours=1)),
        (13, 2, "nickname", "zzz", T0),
        (14, 1, "age", None, T0 + dt.timedelta(days=1)),
        (15, 1, "age", "31", T0),
        (16, 99, "age", "1", T0),
        (17, 4, "age", "1", T0),
        (18, 3, "novalue", "v", T0),
    ], schemas.PATCH_SCHEMA)
    out = {r["record_id"]: r["packed"] for r in packed_records_patch(_records(spark), patches).collect()}
    assert out[1] == RECORDS[0][1].replace("age=30", "age=31")
    assert out[2] == "sessionid=def|searchKeywords=|note=x=y-z|city=E|city=B|"
    assert out[3] == "sessionid=ghi|novalue=v|age="
    assert out[4] is None
    assert set(out) == {1, 2, 3, 4}


def test_unpatched_records_unchanged(spark):
    empty = spark.createDataFrame([], schemas.PATCH_SCHEMA)
    out = {r["record_id"]: r["packed"] for r in packed_records_patch(_records(spark), empty).collect()}
    assert out == {r[0]: r[1] for r in RECORDS}


def test_export_then_import_round_trip(spark):
    enriched = spark.createDataFrame(
        [("s1", 5, ["tea", "茶"], [0, 12], T0, T0, 0, 1, 33, "nurse", "Falel", "female"),
         ("s2", 6, [], [], None, None, None, 2, None, None, None, None)],
        "session_id string, user_id bigint, search_keywords array<string>, click_category_ids array<bigint>, "
        "start_time timestamp_ntz, end_time timestamp_ntz, visit_length bigint, step_length bigint, age int, "
        "professional string, city string, sex string")
    exported = packed_records_export(enriched)
    rows = {r["session_id"]: r["packed"] for r in exported.collect()}
    assert rows["s1"] == ("sessionid=s1|searchKeywords=tea,茶|clickCategoryIds=0,12|visitLength=0|stepLength=1|"
                          "age=33|professional=nurse|city=Falel|sex=female")
    assert rows["s2"] == ("sessionid=s2|searchKeywords=|clickCategoryIds=|visitLength=|stepLength=2|age=|"
                          "professional=|city=|sex=")
    back = packed_records_import(exported.select(
        F.monotonically_increasing_id().alias("record_id"), "packed", F.lit(T0).alias("exported_at")))
    got = {r["session_id"]: (r["search_keywords"], r["click_category_ids"], r["city"]) for r in back.collect()}
    assert got == {"s1": ("tea,茶", "0,12", "Falel"), "s2": ("", "", "")}


def test_round_trip_on_the_session_table(spark, tables_001):
    from sessionlens.operators.sessions import session_table_build
    from sessionlens.sources.tables import Tables
    t = Tables(spark, tables_001)
    enriched = session_table_build(t.actions, t.users)
    exported = packed_records_export(enriched)
    back = packed_records_import(exported.select(
        F.monotonically_increasing_id().alias("record_id"), "packed", F.lit(T0).alias("exported_at")))
    expected = enriched.select(
        F.coalesce("session_id", F.lit("")).alias("session_id"),
        F.array_join("search_keywords", ",").alias("search_keywords"),
        F.array_join(F.transform("click_category_ids", lambda x: x.cast("string")), ",").alias("click_category_ids"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
          for c in ["visit_length", "step_length", "age", "professional", "city", "sex"]])
    cols = expected.columns
    clean = F.lit(True)
    for c in cols:
        clean = clean & ~F.col(c).contains("|")
    want = sorted(tuple(r) for r in expected.where(clean).collect())
    got = sorted(tuple(r) for r in back.select(*cols).where(clean).collect())
    assert want
    assert got == want
