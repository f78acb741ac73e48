"""Mix sources to target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. For a source with share ``w`` of the mixture, block ``k`` is released at
slot ``floor(k / w)`` and due before slot ``ceil((k + 1) / w)``. Each slot is assigned the released block with the
earliest deadline, which keeps every source less than one block from its target after any number of slots.

With integer shares, the schedule repeats with a period equal to their sum. One period is precomputed, regardless of
corpus size, and each row's slot is derived from it arithmetically.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandyard.llm.columns import alias_input_columns, restore_input_columns
from demandyard.operators.frames import literal_dataframe
from demandyard.operators.joins import fits_broadcast
from demandyard.session import materialize, shuffle_partitions

# Weights whose exact ratio needs a longer period are rounded to integer shares of this period.
MAX_PERIOD = 100_000
MAX_SOURCES = 10_000
_BUCKETS_PER_TASK = 8

Source = str | None


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    default_weight: float = 1,
    block_size: int = 4,
    budget: int | None = None,
    max_epochs: int | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str | None = None,
) -> DataFrame:
    """Return one row per position in a weighted mixture of ``budget`` documents (by default, as many as are available).

    ``weights`` are relative. Unlisted sources use ``default_weight``, null is treated as a regular source, and a
    weight of 0 excludes a source. A source larger than its share is randomly downsampled. A smaller one is repeated
    in the same order until its share is filled. Shares are capped only if ``max_epochs`` is set, at what that many
    epochs can fill. If ``size_col`` is set (e.g. a token count), blocks and budget are measured in its units. A
    document then belongs to the block in which it starts, and a size that is null or below 1 counts as 1.

    Adds ``weight`` (the source's share of the mixture), ``epoch``, ``block``, ``release``, ``deadline``, ``slot`` and
    ``position``, the mixture's sort key. Input columns with these names are overwritten and all others are preserved.
    Document text is not used. Duplicate rows and rows with null ids each get their own position, and empty input
    returns an empty result. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    if (
        block_size < 1
        or (max_epochs is not None and max_epochs < 1)
        or min([default_weight, *weights.values()]) < 0
    ):
        raise ValueError(
            "block_size and max_epochs must be positive, and no weight may be negative"
        )
    spark = docs.sparkSession
    bucketed_df = _assign_random_buckets(docs, seed, id_col, source_col, size_col)
    offsets_df = materialize(_compute_bucket_offsets(bucketed_df))
    source_sizes = _collect_source_sizes(offsets_df)
    active_weights = {
        source: weight
        for source in source_sizes
        if (weight := weights.get(source, default_weight)) > 0
    }
    budget = (
        sum(source_sizes[source] for source in active_weights)
        if budget is None
        else budget
    )

    exact_weights = {
        source: Fraction(weight).limit_denominator(10**15)
        for source, weight in active_weights.items()
    }
    if max_epochs is None:
        shares = to_integer_shares(list(exact_weights.values()))
    else:
        shares = to_integer_shares(
            _cap_weights(
                exact_weights, source_sizes, Fraction(max_epochs, max(budget, 1))
            )
        )
    period = max(1, sum(shares))
    full_periods, remaining_slots = divmod(-(-budget // block_size), period)
    quota_rows, schedule_rows = [], []
    for source, share, slots in zip(
        active_weights, shares, schedule_period_slots(shares)
    ):
        quota = (
            full_periods * share + bisect_left(slots, remaining_slots)
        ) * block_size
        quota_rows.append(((source,), share, source_sizes[source], quota))
        schedule_rows += [
            ((source,), block_index, slot) for block_index, slot in enumerate(slots)
        ]
    quotas_df = literal_dataframe(
        spark,
        quota_rows,
        "source struct<name: string>, share long, source_size long, quota long",
    )
    schedule_df = literal_dataframe(
        spark, schedule_rows, "source struct<name: string>, turn long, period_slot long"
    )

    bucket_window = (
        Window.partitionBy("source", "bucket")
        .orderBy("draw", "id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    mixture_df = (
        bucketed_df.join(
            F.broadcast(offsets_df) if fits_broadcast(offsets_df) else offsets_df,
            ["source", "bucket"],
        )
        .join(F.broadcast(quotas_df), "source")
        .where("bucket_start < quota")
        .withColumn(
            "offset",
            F.col("bucket_start") + F.sum("size").over(bucket_window) - F.col("size"),
        )
        .where("offset < quota")
        .withColumn(
            "epoch",
            F.expr("explode(sequence(0L, (quota - 1 - offset) div source_size))"),
        )
        .withColumn("offset", F.expr("epoch * source_size + offset"))
        .withColumn("block", F.expr(f"offset div {block_size}"))
        .withColumn("turn", F.expr("block % share"))
        .join(F.broadcast(schedule_df), ["source", "turn"])
        .withColumn("slot", F.expr(f"block div share * {period} + period_slot"))
        .withColumn("position", F.expr(f"slot * {block_size} + offset % {block_size}"))
        .where(F.col("position") < budget)
    )
    output_cols = (
        (F.col("share") / period).alias("weight"),
        "epoch",
        "block",
        F.expr(f"block * {period} div share").alias("release"),
        F.expr(f"((block + 1) * {period} + share - 1) div share").alias("deadline"),
        "slot",
        "position",
    )
    return restore_input_columns(mixture_df, docs, output_cols)


def schedule_period_slots(shares: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period, scheduled earliest-deadline-first with ties broken by source order."""
    period = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    unreleased = [(0, source) for source in range(len(shares))]
    released: list[tuple[int, int]] = []
    for slot in range(period):
        while unreleased and unreleased[0][0] <= slot:
            _, source = heapq.heappop(unreleased)
            deadline = -(-(len(slots[source]) + 1) * period // shares[source])
            heapq.heappush(released, (deadline, source))
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        heapq.heappush(
            unreleased, (len(slots[source]) * period // shares[source], source)
        )
    return slots


def to_integer_shares(weights: Sequence[Fraction]) -> list[int]:
    """Return the smallest integers in the ratio of ``weights``, falling back to rounded shares of ``MAX_PERIOD``."""
    total = sum(weights)
    proportions = [weight / total for weight in weights]
    period = min(
        MAX_PERIOD, math.lcm(*(proportion.denominator for proportion in proportions))
    )
    return [max(1, round(proportion * period)) for proportion in proportions]


def _cap_weights(
    exact: Mapping[Source, Fraction],
    source_sizes: Mapping[Source, int],
    cap_factor: Fraction,
) -> list[Fraction]:
    """Normalise the weights, cap each at ``cap_factor`` times its source's size, and redistribute the excess."""
    remaining_share = Fraction(1)
    remaining_weight = sum(exact.values())
    proportions = {}
    for source in sorted(
        exact, key=lambda source: source_sizes[source] / exact[source]
    ):
        proportions[source] = min(
            remaining_share * exact[source] / remaining_weight,
            cap_factor * source_sizes[source],
        )
        remaining_share -= proportions[source]
        remaining_weight -= exact[source]
    return [proportions[source] for source in exact]


def _assign_random_buckets(
    docs: DataFrame, seed: int, id_col: str, source_col: str, size_col: str | None
) -> DataFrame:
    """Add a random sort key, ``draw``, and its leading bits as ``bucket``, to spread each source across all tasks."""
    bucket_bits = (
        shuffle_partitions(docs.sparkSession) * _BUCKETS_PER_TASK
    ).bit_length()
    size = F.greatest(F.col(size_col), F.lit(1)) if size_col else F.lit(1)
    return docs.select(
        *alias_input_columns(docs),
        F.struct(F.col(source_col).cast("string").alias("name")).alias("source"),
        F.col(id_col).alias("id"),
        size.cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_col).alias("draw"),
    ).withColumn("bucket", F.shiftright("draw", 64 - bucket_bits))


def _compute_bucket_offsets(bucketed_df: DataFrame) -> DataFrame:
    bucket_sizes_df = bucketed_df.groupBy("source", "bucket").agg(
        F.sum("size").alias("bucket_size")
    )
    cumulative_size = F.sum("bucket_size").over(
        Window.partitionBy("source").orderBy("bucket")
    )
    return bucket_sizes_df.withColumn(
        "bucket_start", cumulative_size - F.col("bucket_size")
    )


def _collect_source_sizes(buckets_df: DataFrame) -> dict[Source, int]:
    """Collect the total size of each source, sorted by name with null last."""
    rows = (
        buckets_df.groupBy("source.name")
        .agg(F.sum("bucket_size"))
        .head(MAX_SOURCES + 1)
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return dict(sorted(rows, key=lambda row: (row[0] is None, row[0])))
