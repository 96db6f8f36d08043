"""Order-dependent numbering helpers against plain Python numbering."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from otifkit.operators.ordering import row_number_within, sequence_number, top_k_per_group


def test_row_number_within_matches_a_window_across_chunks(spark):
    rnd = random.Random(3)
    # One hot group spanning several chunks, a few ordinary groups, and gaps in the order column.
    rows = [("hot", n) for n in rnd.sample(range(1, 400), 250)] + [(f"g{i % 7}", n) for i, n in enumerate(range(1, 60, 2))]
    df = spark.createDataFrame(rows, "g string, pos long")
    got = row_number_within(df, ["g"], "pos", "k", chunk=32)
    want = df.withColumn("k", F.row_number().over(Window.partitionBy("g").orderBy("pos")).cast("int"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_sequence_number_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"), F.col("id").alias("tie"))
    got = sequence_number(df, ["v", "tie"], "n", num_partitions=6).orderBy("n").collect()
    assert [r["n"] for r in got] == list(range(1, 5001))
    assert [(r["v"], r["tie"]) for r in got] == sorted((r["v"], r["tie"]) for r in got)


def test_top_k_per_group_keeps_lowest(spark):
    df = spark.createDataFrame([(g, v) for g in "ab" for v in range(20)], "g string, v int")
    got = top_k_per_group(df, ["g"], [F.col("v")], 3).collect()
    assert sorted((r["g"], r["v"], r["rank"]) for r in got) == [(g, v, v + 1) for g in "ab" for v in range(3)]


def test_shared_dir_comes_from_the_session(spark):
    from otifkit.session import new_work_dir, shared_dir

    base = shared_dir(spark)
    assert base == spark.sparkContext._jsc.sc().getCheckpointDir().get()
    assert new_work_dir(spark, "x").startswith(base.rstrip("/") + "/otifkit/x/")
