"""Operators checked against brute-force versions on small rows built here."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.functions.derive import derive_prefix, derive_ratio, latest_value
from starloom.operators.cursor import filter_cursor_range
from starloom.operators.keys import assign_dense_keys
from starloom.operators.merge import AmbiguousMergeError, merge_upsert


@pytest.mark.parametrize("parts", [1, 3, 16, None])
def test_dense_keys_match_global_row_number(spark, parts):
    rnd = random.Random(parts or 0)
    keys = {"".join(rnd.choice("aZ-é0 ") for _ in range(rnd.randint(0, 6))) for _ in range(3000)}
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: r["key"] for r in assign_dense_keys(df, "k", 41, "key", num_partitions=parts).collect()}
    expected = {r["k"]: r["key"] for r in df.select(
        "k", (F.row_number().over(Window.orderBy("k")) + 40).alias("key")).collect()}
    assert got == expected


def test_dense_keys_per_group(spark):
    rows = [("a", f"k{i:03d}") for i in range(50)] + [("b", f"k{i:03d}") for i in range(0, 100, 3)]
    df = spark.createDataFrame(rows, "g string, k string")
    got = assign_dense_keys(df, "k", {"a": 1, "b": 1000}, "key", group="g", num_partitions=5).collect()
    for g, start in (("a", 1), ("b", 1000)):
        ks = sorted((r["k"], r["key"]) for r in got if r["g"] == g)
        assert [key for _, key in ks] == list(range(start, start + len(ks)))


def test_empty_input_gets_no_keys(spark):
    df = spark.createDataFrame([], "k string")
    assert assign_dense_keys(df, "k", 1, "key").count() == 0


def test_merge_cases(spark):
    target = spark.createDataFrame(
        [(1, "keep"), (2, "old"), (None, "null-key target")], "k int, v string")
    source = spark.createDataFrame(
        [(2, None), (3, "new"), (3, "new twin"), (None, "null-key source")], "k int, v string")
    got = sorted(merge_upsert(target, source, ["k"]).collect(), key=repr)
    assert got == sorted([
        (1, "keep"),            # no match: unchanged
        (2, None),              # one match: takes the source's values, NULL included
        (None, "null-key target"),  # a NULL key never matches
        (3, "new"), (3, "new twin"),  # unmatched source rows all inserted
        (None, "null-key source"),
    ], key=repr)


def test_merge_refuses_ambiguous_source(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    with pytest.raises(AmbiguousMergeError):
        merge_upsert(target, source, ["k"])


def test_prefix_and_ratio(spark):
    df = spark.createDataFrame(
        [("Axe-M1", 10, 4), ("PLAIN", 1, 0), ("-lead", None, 2), (None, 5, None), ("a-b-c", -7, 2)],
        "m string, r long, u long")
    got = df.select(derive_prefix("m").alias("p"), derive_ratio("r", "u").alias("q")).collect()
    assert [tuple(x) for x in got] == [("Axe", 2.5), ("PLAIN", None), ("", None), (None, None), ("a", -3.5)]


def test_latest_value_order(spark):
    df = spark.createDataFrame(
        [("k", "DT2", "b"), ("k", "DT2", "a"), ("k", "DT1", "z"), ("k", None, "zz"),
         ("n", "DT5", None), ("n", "DT5", "x"), ("m", "DT9", None)],
        "k string, d string, v string")
    got = dict(df.groupBy("k").agg(latest_value("v", "d").alias("v")).collect())
    assert got == {"k": "b", "n": "x", "m": None}


def test_cursor_range(spark):
    df = spark.createDataFrame([("DT1",), ("DT2",), ("DT3",), (None,)], "d string")
    assert sorted(r[0] for r in filter_cursor_range(df, "d", "DT1", "DT3").collect()) == ["DT2", "DT3"]
    assert sorted(r[0] for r in filter_cursor_range(df, "d", None, "DT2").collect()) == ["DT1", "DT2"]
    assert filter_cursor_range(df, "d", None, None).count() == 0


def test_conform_types_strict_and_lenient(spark):
    from pyspark.sql import types as T

    from starloom.functions.derive import conform_types

    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.StringType())])
    good = spark.createDataFrame([("s1", "1.9"), ("s2", "-2.5")], "s string, n string")
    assert [tuple(r) for r in conform_types(good, schema).collect()] == [(1, "s1"), (-2, "s2")]
    bad = spark.createDataFrame([("s3", "two")], "s string, n string")
    with pytest.raises(Exception):
        conform_types(bad, schema).collect()
    assert [tuple(r) for r in conform_types(bad, schema, strict=False).collect()] == [(None, "s3")]


def test_star_aggregate_groups(spark):
    from starloom.plans.reports import star_aggregate

    fact = spark.createDataFrame([(10, 1, 1, 7), (20, 2, 1, None), (5, None, None, 7)],
                                 "Revenue long, Units_Sold long, dim_branch_key long, dim_date_key long")
    dims = {
        "branch": spark.createDataFrame([("B1", "North", 1)], "Branch_ID string, BranchName string, dim_branch_key long"),
        "dealer": spark.createDataFrame([], "Dealer_ID string, DealerName string, dim_dealer_key long"),
        "model": spark.createDataFrame([], "Model_ID string, model_name string, dim_model_key long"),
        "date": spark.createDataFrame([("DT1", 7)], "Date_ID string, dim_date_key long"),
    }
    got = sorted(tuple(r) for r in star_aggregate(fact, dims, ["BranchName"]).collect()
                 if r[0] is not None)
    assert got == [("North", 30, 3, 2)]
    got = {r["Date_ID"]: tuple(r)[1:] for r in star_aggregate(fact, dims, ["Date_ID"]).collect()}
    assert got == {"DT1": (15, 1, 2), None: (20, 2, 1)}


def test_unequal_rows_is_null_safe(spark):
    from starloom.plans.fact import unequal_rows

    schema = ("Revenue long, Units_Sold long, revenue_per_unit double, dim_branch_key long, "
              "dim_dealer_key long, dim_model_key long, dim_date_key long")
    stored = spark.createDataFrame([(1, 1, 1.0, 1, None, 1, 5), (2, 1, 2.0, 1, 1, 1, None), (9, 9, 1.0, 1, 1, 1, 1)],
                                   schema)
    new = spark.createDataFrame([(1, 1, 1.0, 1, None, 1, 5), (2, 1, 2.0, 1, 1, 1, None), (3, 1, 3.0, 1, 1, 1, 6)],
                                schema)
    assert [tuple(r) for r in unequal_rows(new, stored).collect()] == [(3, 1, 3.0, 1, 1, 1, 6)]


@pytest.mark.parametrize("few", [0, 1 << 21])
def test_new_rows_shuffle_only_stored_rows_that_may_be_equal(spark, monkeypatch, few):
    from starloom.operators import dedup

    monkeypatch.setattr(dedup, "_FEW_CODES", few)
    rows = lambda *r: spark.createDataFrame(r, "a string, b long")
    got = dedup.new_rows(rows(("x", 1), ("x", 1), (None, 1), ("y", None), (None, None), ("z", 3)),
                         rows(("x", 2), (None, 1), ("y", None), ("y", None), ("w", 1)), ["a", "b"])
    assert {tuple(r) for r in got.collect()} == {("x", 1), (None, None), ("z", 3)} and got.count() == 3
    # The history is filtered by hash before it meets the new rows.
    stored_side = got._jdf.queryExecution().optimizedPlan().toString().split("Union")[1]
    assert "LeftSemi" in stored_side


def test_new_rows_that_occur_once_are_not_shuffled(spark):
    from starloom.operators.dedup import new_rows

    rows = spark.range(0, 300, 1, 3).withColumn("place", F.spark_partition_id())
    got = new_rows(rows, rows.where("id < 50"), ["id", "place"]).withColumn("now", F.spark_partition_id()).collect()
    assert sorted(r["id"] for r in got) == list(range(50, 300))
    assert all(r["place"] == r["now"] for r in got)
