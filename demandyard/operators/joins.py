"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandyard.session import materialize, shuffle_partitions

SKEW_SAMPLE_FRACTION = 0.01
# Keys with fewer sampled rows than this are too rare for a reliable frequency estimate.
_MIN_SAMPLE_COUNT = 10
# Split each skewed key into chunks of about a quarter of the average shuffle partition.
_SPLITS_PER_TASK = 4
_CANDIDATES_PER_SALT = 8
_KEY_HASH = "_look_up_hash"
_SALTS = "_look_up_salts"
_SALT = "_look_up_salt"


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the broadcast threshold."""
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= broadcast_limit(rows.sparkSession)


def inputs_fit_broadcast(rows: DataFrame) -> bool:
    """Return whether every source table of ``rows`` is within the broadcast threshold, making skew harmless."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    threshold = broadcast_limit(rows.sparkSession)
    return all(
        int(str(leaves.apply(i).stats().sizeInBytes())) <= threshold
        for i in range(leaves.size())
    )


class SkewDetector:
    """Lazily detects skewed values for one or more join keys of ``rows`` in a single pass.

    A value is skewed if it would fill more than half of an average shuffle partition, so there are at most two per
    partition. The estimate only affects how rows are distributed, never the join result.
    """

    def __init__(self, rows: DataFrame, *keys: Sequence[str]) -> None:
        self._rows = rows
        self._keys = [tuple(key) for key in keys]
        self._salts: list[dict[int, list[int]]] | None = None
        self._lock = Lock()

    def salts(self, key: Sequence[str]) -> dict[int, list[int]]:
        """Map the hash of each skewed value of ``key`` to salts that send its rows to different partitions."""
        with self._lock:
            if self._salts is None:
                self._salts = self._search()
        return self._salts[self._keys.index(tuple(key))]

    def _search(self) -> list[dict[int, list[int]]]:
        num_partitions = shuffle_partitions(self._rows.sparkSession)
        columns = list(dict.fromkeys(name for key in self._keys for name in key))
        hashes = F.posexplode(F.array(*(F.xxhash64(*key) for key in self._keys))).alias(
            "key_no", _KEY_HASH
        )
        counts_df = (
            self._rows.select(*columns)
            .sample(SKEW_SAMPLE_FRACTION, seed=0)
            .select(*columns, hashes)
            .groupBy("key_no", _KEY_HASH)
            .agg(
                F.count("*").alias("sightings"),
                *(F.first(name).alias(name) for name in columns),
            )
        )
        avg_partition_rows = counts_df.agg(
            F.sum("sightings") / (num_partitions * len(self._keys))
        ).scalar()
        skewed_df = counts_df.withColumn(
            "load", F.col("sightings") / avg_partition_rows
        ).where((F.col("load") > 0.5) & (F.col("sightings") >= _MIN_SAMPLE_COUNT))
        num_splits = F.least(
            F.ceil(F.col("load") * _SPLITS_PER_TASK), F.lit(num_partitions)
        ).cast("int")
        candidates = F.sequence(F.lit(0), num_splits * _CANDIDATES_PER_SALT)
        targets = F.array(
            *(
                _salt_partition_ids(key, candidates, num_partitions)
                for key in self._keys
            )
        )[F.col("key_no")]

        salts_by_key: list[dict[int, list[int]]] = [{} for _ in self._keys]
        for key_no, key_hash, num_salts, partition_ids in skewed_df.select(
            "key_no", _KEY_HASH, num_splits, targets
        ).collect():
            salt_by_partition = {
                partition_id: salt for salt, partition_id in enumerate(partition_ids)
            }
            salts_by_key[key_no][key_hash] = list(salt_by_partition.values())[
                :num_salts
            ]
        return salts_by_key


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    probe: SkewDetector | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must be unique on ``keys``. The plan scans each side once.

    The lookup table is broadcast if it is within the threshold. Otherwise skewed keys are salted and only their
    lookup rows are replicated, so no single task receives a whole hot key. A row's salt is derived from its input
    partition ID, which spreads exact duplicates and is deterministic across task retries.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Pass ``probe`` to share skew detection between
    joins, or to run it on an upstream DataFrame that is cheaper to read.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(keys), how)

    salts_by_hash = (probe or SkewDetector(rows, keys)).salts(keys)
    if not salts_by_hash:
        return rows.join(lookup_df, list(keys), how)

    values_sql = ", ".join(
        f"({key_hash}L, array({', '.join(map(str, salts))}))"
        for key_hash, salts in salts_by_hash.items()
    )
    salts_df = F.broadcast(
        rows.sparkSession.sql(f"VALUES {values_sql} AS frequent({_KEY_HASH}, {_SALTS})")
    )
    key_salts = F.coalesce(_SALTS, F.array(F.lit(0)))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salts_df = df.withColumn(_KEY_HASH, F.xxhash64(*keys)).join(
            salts_df, _KEY_HASH, "left"
        )
        return with_salts_df.withColumn(_SALT, salt).drop(_KEY_HASH, _SALTS)

    salted_df = add_salt(rows, key_salts[F.spark_partition_id() % F.size(key_salts)])
    return salted_df.join(
        add_salt(lookup_df, F.explode(key_salts)), [*keys, _SALT], how
    ).drop(_SALT)


def null_safe_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` with null-safe equality on the join keys."""
    composite_key = F.struct(*keys)
    lookup_df = lookup_df.withColumn("whole_key", composite_key).drop(*keys)
    return lookup_join(
        rows.withColumn("whole_key", composite_key), lookup_df, ["whole_key"], how
    ).drop("whole_key")


def attach_totals(
    grouped_df: DataFrame, totals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the columns of ``totals_df``, which is unique on ``keys``, to the aggregated ``grouped_df``.

    The join is null-safe. Without keys, the single total is read as a scalar subquery. Totals of large tables are
    materialized first so that ``lookup_join`` sees their actual size. If they are too large to broadcast,
    ``grouped_df`` is also materialized so that skew detection does not recompute it.
    """
    if not keys:
        return grouped_df.withColumns(
            {name: totals_df.select(name).scalar() for name in totals_df.columns}
        )
    if inputs_fit_broadcast(grouped_df):
        aliases = {key: f"{key}_of_total" for key in keys}
        join_condition = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
        ]
        return grouped_df.join(
            totals_df.withColumnsRenamed(aliases), join_condition, "left"
        ).drop(*aliases.values())
    totals_df = materialize(totals_df)
    return null_safe_lookup_join(
        grouped_df if fits_broadcast(totals_df) else materialize(grouped_df),
        totals_df,
        keys,
    )


def _salt_partition_ids(
    key: Sequence[str], salts: Column, num_partitions: int
) -> Column:
    """Return the shuffle partition ID that the key hashes to with each salt."""
    return F.transform(
        salts, lambda salt: F.pmod(F.hash(*key, salt), F.lit(num_partitions))
    )
