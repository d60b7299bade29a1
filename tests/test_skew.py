import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from docferry.operators.skew import salted_left_join, with_preceding_max
from tests.records import make_df


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def one_busy_key(spark, as_on_a_cluster, settings):
    """Set 32 shuffle partitions and return a DataFrame where two thirds of the rows have key 0."""
    settings({"spark.sql.shuffle.partitions": "32"})
    return spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, id, 0)"))


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("direction", [F.asc, F.desc])
def test_segmented_scan_matches_window_function(
    spark, as_on_a_cluster, seed, direction
):
    rng = random.Random(seed)
    keys = [None, 1, 2, 3, *[rng.choice([None, 1, 3])] * 8]
    values = [*[None] * rng.choice([10, 20_000]), *range(-500, 500)]
    timestamps = range(3 * 5**seed)
    rows = [
        {"key": rng.choice(keys), "at": ts, "x": rng.choice(values)}
        for ts in timestamps
    ]
    df = make_df(spark, "key int, at int, x int", rows)
    preceding_window = (
        Window.partitionBy("key").orderBy(direction("at")).rowsBetween(-10_000, -1)
    )

    actual_df = with_preceding_max(df, "before", F.col("x"), ["key"], [direction("at")])
    expected_df = df.withColumn("before", F.max("x").over(preceding_window))
    assert actual_df.orderBy("at").collect() == expected_df.orderBy("at").collect()


def test_segmented_scan_distributes_hot_key_across_partitions(one_busy_key):
    scanned_df = with_preceding_max(
        one_busy_key, "before", F.col("id"), ["key"], ["id"]
    )
    assert (
        largest_partition_fraction(scanned_df.filter(~F.col("before").eqNullSafe(-1)))
        < 0.2
    )


def test_salted_join_distributes_hot_key_and_matches_left_join(spark, one_busy_key):
    lookup_df = spark.range(0, 30_000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("x")
    )
    joined_df = salted_left_join(one_busy_key, lookup_df, "key", "id")
    assert largest_partition_fraction(joined_df.filter(~F.col("x").eqNullSafe(1))) < 0.1
    assert sorted(joined_df.collect()) == sorted(
        one_busy_key.join(lookup_df, "key", "left").collect()
    )
