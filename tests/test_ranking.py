"""Tests for distributed row numbering, ranks and percentiles against Python reference results."""

import math
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from demandyard.operators.frames import literal_dataframe
from demandyard.operators.numbering import assign_surrogate_keys
from demandyard.operators.ranking import (
    exact_percentiles,
    compute_rank_counts,
    with_ranks,
)
from tests.comparing import collect_tuples


def generate_amounts(count):
    """Generate amounts of mixed sign and magnitude, with about a third tied at 0 and many in one narrow range."""
    rng = random.Random(count)
    unscaled_values = [
        rng.randint(-(10**digits), 10**digits)
        for digits in rng.choices(range(17), k=count)
    ]
    return [
        Decimal(rng.choice([0, value, 10**7 + rng.randrange(50)])).scaleb(-4)
        for value in unscaled_values
    ]


def test_surrogate_keys_follow_sort_order_regardless_of_partitioning(spark):
    rows = [(value,) for value in [*generate_amounts(500), None, None]]
    df = literal_dataframe(spark, rows, "amount decimal(18,4)")
    expected = list(enumerate([None, None, *sorted(generate_amounts(500))], 41))
    for partitions in (1, 7):
        assert (
            collect_tuples(
                assign_surrogate_keys(
                    df.repartition(partitions), "key", ["amount"], after=40
                )
            )
            == expected
        )


def test_key_assignment_spreads_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(0, 80_000, numPartitions=16).selectExpr(
        "if(id % 4 = 0, id, 5) AS value"
    )
    keyed_df = assign_surrogate_keys(skewed_df, "key", ["value"], ranges=8)
    assert keyed_df.agg(
        F.min("key"), F.max("key"), F.count_distinct("key")
    ).first() == (1, 80_000, 80_000)
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in keyed_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 80_000 / 4


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_ranks_values_descending_within_each_group(request, session):
    rows = [
        (i, ["a", "b", None][i % 3], amount, i % 7)
        for i, amount in enumerate(generate_amounts(600))
    ]
    schema = "id int, kind string, amount decimal(28,4), units int"
    df = literal_dataframe(request.getfixturevalue(session), rows, schema)

    def rank(row, col_index):
        return 1 + sum(
            other[1] == row[1] and other[col_index] > row[col_index] for other in rows
        )

    ranked_df = with_ranks(df, ["kind"], {"by_amount": "amount", "by_units": "units"})
    assert collect_tuples(ranked_df, "id by_amount by_units") == [
        (row[0], rank(row, 2), rank(row, 3)) for row in rows
    ]


def test_ranking_spreads_clustered_values_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    clustered_df = session.range(10**9, 10**9 + 40_000).toDF("value")
    ranked = (
        compute_rank_counts(clustered_df, [], "value")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (
        ranked.value + ranked.ahead == 10**9 + 39_999
    ).all() and ranked.task.value_counts().max() < 40_000 / 4


@pytest.mark.parametrize(
    ("session", "count"),
    [
        *(("spark", count) for count in (1, 2, 10, 11, 77, 500)),
        ("shuffling_spark", 500),
    ],
)
def test_exact_percentiles_match_python_reference(request, session, count):
    spark = request.getfixturevalue(session)
    values = sorted(generate_amounts(count))
    df = literal_dataframe(
        spark, [(value,) for value in [*values, None]], "amount decimal(18,4)"
    )

    percentiles = exact_percentiles(df, "amount", [0, 0.5, 0.9, 1]).collect()

    assert len(percentiles) == 4
    for fraction, value_count, interpolated, nearest in percentiles:
        position = Fraction(fraction) * (count - 1)
        lower = Fraction(values[math.floor(position)])
        upper = Fraction(values[math.ceil(position)])
        assert value_count == count
        assert interpolated == pytest.approx(
            float(lower + position % 1 * (upper - lower)), rel=1e-14
        )
        assert nearest == values[max(math.ceil(fraction * count) - 1, 0)]
