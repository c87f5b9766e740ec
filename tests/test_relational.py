from pyspark.sql import functions as F

from bookwise.operators.relational import (assign_dense_keys, dedupe, latest_per_key, lookup, ordinal_buckets,
                                          with_computed)


def test_dedupe_case(spark):
    df = spark.createDataFrame([("a", 1), ("A", 2), ("a", 3)], "k string, load_seq long")
    assert sorted(r.load_seq for r in dedupe(df, "k").collect()) == [1, 2]
    assert [r.load_seq for r in dedupe(df, "k", case_sensitive=False).collect()] == [1]


def test_lookup_last_wins_and_never_fans_out(spark):
    dim = spark.createDataFrame([(1, "x", 1), (1, "y", 2), (None, "n", 3)], "k long, v string, load_seq long")
    probe = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    inner = lookup(probe, dim, "k", how="inner").collect()
    assert sorted((r.k, r.v) for r in inner if r.k is not None) == [(1, "y")]
    assert any(r.k is None and r.v == "n" for r in inner)
    left = lookup(probe, dim, "k", how="left")
    assert left.count() == 3
    assert {(r.k, r.v) for r in left.collect()} == {(1, "y"), (2, None), (None, "n")}


def test_dense_keys_are_dense_and_stable_under_repartition(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("load_seq"))
    a = assign_dense_keys(df, "sk", ["load_seq"], width=100)
    b = assign_dense_keys(df.repartition(7), "sk", ["load_seq"], width=100)
    rows = sorted((r.load_seq, r.sk) for r in a.collect())
    assert [sk for _, sk in rows] == list(range(1, 5001))
    assert rows == sorted((r.load_seq, r.sk) for r in b.collect())


def test_keys_alone_are_numbered_from_one_shuffle(spark):
    rows = spark.range(1000).select(F.col("id").alias("load_seq"), (F.col("id") % 400).alias("k"), F.lit("text").alias("text"))
    first = rows.groupBy("k").agg(F.min("load_seq").alias("load_seq"), F.max("text").alias("text"))
    keys = assign_dense_keys(first, "sk", ["load_seq", "k"], width=100).select("k", "sk")
    assert {(r.k, r.sk) for r in keys.collect()} == {(k, k + 1) for k in range(400)}
    keys.collect()
    assert keys._jdf.queryExecution().executedPlan().toString().count("ReusedExchange") >= 1


def test_computed_columns_are_computed_once(spark):
    rows = spark.range(10).select("id", F.lit("5").alias("text"))
    joined = with_computed(rows, n=F.regexp_replace("text", "5", "6").cast("long")).join(spark.range(10).withColumnRenamed("id", "n"), "n")
    assert joined.count() == 10
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") <= 1


def test_ordinal_buckets_last_takes_remainder(spark):
    df = spark.range(100).withColumnRenamed("id", "load_seq")
    counts = {r.bucket: r["count"] for r in ordinal_buckets(df, ["load_seq"], 48).groupBy("bucket").count().collect()}
    assert all(counts[b] == 2 for b in range(47)) and counts[47] == 6


def test_latest_per_key_keeps_nulls_of_last_row(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, None, 2)], "k long, v string, load_seq long")
    assert latest_per_key(df, "k").first().v is None
