"""Tests that broadcast and skew-aware lookups return the same rows, and that hot keys are spread across partitions."""

import pytest
from pyspark.sql import functions as F

from demandyard.operators.frames import literal_dataframe
from demandyard.operators.joins import (
    attach_totals,
    fits_broadcast,
    lookup_join,
    null_safe_lookup_join,
)
from tests.comparing import assert_same_rows, collect_tuples


def make_skewed_df(spark, hot_key="7"):
    """Build 60,000 rows, half of which are duplicates of a single hot key."""
    return spark.range(0, 60_000, numPartitions=16).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id % 1001) AS key"
    )


def members(spark):
    return spark.range(0, 900).selectExpr("id AS key", "id * 2 AS attribute")


def test_fits_broadcast_respects_threshold(spark, shuffling_spark):
    assert fits_broadcast(members(spark))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(members(shuffling_spark))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("dominant", ["7", "5000", "NULL"])
def test_skew_aware_lookup_matches_plain_join(shuffling_spark, how, dominant):
    skewed_df = make_skewed_df(shuffling_spark, dominant)
    lookup_df = members(shuffling_spark)
    actual_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert_same_rows(
        actual_df.groupBy(*actual_df.columns).count(),
        expected_df.groupBy(*expected_df.columns).count(),
    )


@pytest.mark.parametrize("dominant", ["7", "NULL"])
def test_lookup_join_avoids_partition_skew(shuffling_spark, dominant):
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(
        make_skewed_df(session, dominant), members(session), ["key"]
    )
    partition_sizes = [
        size
        for _, size in joined_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 1.3 * 60_000 / 8


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_null_safe_lookup_matches_nulls_in_composite_keys(request, session):
    spark = request.getfixturevalue(session)
    df = literal_dataframe(spark, [(1, None), (None, None), (1, 2)], "a int, b int")
    lookup_df = literal_dataframe(
        spark, [(1, None, "x"), (None, None, "y")], "a int, b int, label string"
    )
    assert collect_tuples(null_safe_lookup_join(df, lookup_df, ["a", "b"])) == [
        (1, 2, None),
        (1, None, "x"),
        (None, None, "y"),
    ]


def test_attach_totals_handles_null_keys_and_grand_totals(spark):
    groups_df = literal_dataframe(spark, [("a",), ("b",), (None,)], "name string")
    totals_df = literal_dataframe(
        spark, [("a", 1), (None, 2)], "name string, total int"
    )
    assert collect_tuples(attach_totals(groups_df, totals_df, ["name"])) == [
        ("a", 1),
        ("b", None),
        (None, 2),
    ]
    assert (
        collect_tuples(
            attach_totals(groups_df, totals_df.agg(F.sum("total").alias("total")), []),
            "total",
        )
        == [(3,)] * 3
    )


def test_attach_totals_spreads_hot_key_across_partitions(shuffling_spark):
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.files.minPartitionNum", "16")
    joined_df = attach_totals(make_skewed_df(session), members(session), ["key"])
    hot_key_df = joined_df.select("*", F.spark_partition_id().alias("task")).where(
        "key = 7 AND attribute = 14"
    )
    partition_sizes = [size for _, size in hot_key_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) > 30_000 and max(partition_sizes) < 30_000 / 4
