"""Tests that mixing keeps every source within one block of its target, regardless of input partitioning."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandyard.llm import mixing
from demandyard.llm.mixing import (
    MAX_PERIOD,
    mix_sources,
    schedule_period_slots,
    to_integer_shares,
)
from tests.comparing import collect_tuples
from tests.llm.corpora import make_documents_df, with_conflicting_columns


def corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_documents_df(
        spark, [(doc_id, "text", source) for doc_id, source in enumerate(sources)]
    )


def earliest_deadline_first(weights, num_slots):
    """Return the source index for each slot, using brute-force earliest-deadline-first scheduling."""
    counts, schedule = [0] * len(weights), []
    for slot in range(num_slots):
        released = [
            source
            for source, weight in enumerate(weights)
            if counts[source] // weight <= slot
        ]
        schedule.append(
            min(
                released, key=lambda source: -(-(counts[source] + 1) // weights[source])
            )
        )
        counts[schedule[-1]] += 1
    return schedule


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_each_source_stays_within_one_block_of_target(shares):
    period = sum(shares)
    slots_by_source = schedule_period_slots(shares)
    assert sorted(slot for slots in slots_by_source for slot in slots) == list(
        range(period)
    )
    for share, slots in zip(shares, slots_by_source):
        assert all(
            abs(sum(slot < t for slot in slots) * period - t * share) < period
            for t in range(period + 1)
        )


def test_integer_shares_are_exact_unless_max_period_is_exceeded():
    assert to_integer_shares([Fraction(1, 2), Fraction(3, 10), Fraction(1, 5)]) == [
        5,
        3,
        2,
    ]
    assert to_integer_shares([Fraction(1, 10**9), Fraction(1)]) == [1, MAX_PERIOD]


def test_mixture_follows_schedule_across_periods_regardless_of_partitioning(spark):
    sizes = {"a": 300, "b": 25, "c": 60, None: 15}
    weights = {"a": 0.3, "b": 0.4, "c": 0.2, None: 0.1}
    mixed = mix_sources(corpus(spark, sizes), weights, block_size=4)
    rows = sorted(mixed.collect(), key=lambda row: row.position)

    assert [row.position for row in rows] == list(range(400))
    schedule = earliest_deadline_first(
        [Fraction(str(weight)) for weight in weights.values()], 100
    )
    assert [row.source for row in rows] == [
        list(weights)[source] for source in schedule for _ in range(4)
    ]
    assert all(
        row.release <= row.slot < row.deadline and row.weight == weights[row.source]
        for row in rows
    )
    doc_counts = Counter((row.source, row.doc_id) for row in rows)
    assert {count for (source, _), count in doc_counts.items() if source == "a"} == {1}
    assert {count for (source, _), count in doc_counts.items() if source == "b"} == {
        6,
        7,
    }

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "37")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert collect_tuples(
        mix_sources(corpus(session, sizes).repartition(3), weights, block_size=4)
    ) == collect_tuples(mixed)


def test_small_source_is_oversampled_to_reach_target(spark):
    mixed = mix_sources(corpus(spark, {"a": 198, "tiny": 2}), {"a": 3}, block_size=1)
    assert collect_tuples(mixed.groupBy("source", "weight").count()) == [
        ("a", 0.75, 150),
        ("tiny", 0.25, 50),
    ]
    assert collect_tuples(mixed.where("source = 'tiny'").groupBy("doc_id").count()) == [
        (198, 25),
        (199, 25),
    ]


def test_max_epochs_caps_oversampling_and_zero_weight_excludes_source(spark):
    mixed = mix_sources(
        corpus(spark, {"a": 98, "tiny": 2, "off": 9}),
        {"off": 0},
        block_size=1,
        max_epochs=5,
    )
    assert collect_tuples(mixed.groupBy("source", "weight").count()) == [
        ("a", 0.9, 90),
        ("tiny", 0.1, 10),
    ]


def test_shares_use_size_column_when_provided(spark):
    docs = corpus(spark, {"long": 50, "unsized": 200}).withColumn(
        "tokens", F.when(F.col("source") == "long", 5)
    )
    mixed = mix_sources(docs, {}, block_size=10, budget=200, size_col="tokens")
    assert collect_tuples(mixed.groupBy("source").count()) == [
        ("long", 20),
        ("unsized", 100),
    ]


def test_skewed_source_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    docs = session.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 10 = 0, 'rare', 'hot') AS source"
    )
    mixed = mix_sources(docs, {"hot": 9}).select(F.spark_partition_id().alias("task"))
    assert (
        max(count for _, count in mixed.groupBy("task").count().collect()) < 20_000 / 4
    )


def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "same", "a"),
        (1, "same", "a"),
        (None, None, "a"),
        (None, "x" * 10**6, "a"),
    ]
    mixed = mix_sources(
        with_conflicting_columns(
            make_documents_df(spark, rows), "bucket size draw Position"
        ),
        {},
    ).collect()
    assert Counter(row[:3] for row in mixed) == Counter(rows)
    assert sorted(row.position for row in mixed) == [0, 1, 2, 3]
    assert {
        row[name] for row in mixed for name in ("bucket", "size", "row", "a.b")
    } == {"own"}


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(corpus(spark, {}), {"a": 1}).collect() == []


def test_rejects_negative_weights_and_too_many_sources(spark, monkeypatch):
    docs = corpus(spark, {"a": 1, "b": 1})
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"a": -1})
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="sources"):
        mix_sources(docs, {})
