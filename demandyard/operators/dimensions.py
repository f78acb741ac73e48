"""Upsert staged products and retailers into their dimensions (SCD Type 1). Surrogate keys never change."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandyard.functions.dates import timestamp
from demandyard.functions.keys import has_natural_key, build_join_keys
from demandyard.operators.joins import lookup_join
from demandyard.operators.numbering import assign_surrogate_keys
from demandyard.schemas import TABLES, Dimension
from demandyard.session import checkpoint


class ValidationResult(NamedTuple):
    """Staged rows split into accepted rows (one per natural key) and rejected rows with a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def member_keys(existing: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each normalized natural key to its surrogate key, using the lowest one if there are duplicates."""
    return (
        _with_match_key(existing, dimension)
        .groupBy(*dimension.match_columns)
        .agg(F.min(dimension.key).alias(dimension.key))
    )


def validate_members(staged: DataFrame, dimension: Dimension) -> ValidationResult:
    """Validate and deduplicate staged dimension rows before a merge.

    A row is rejected if part of its key is null (``null_key``) or if rows with the same key differ in any
    attribute (``conflicting_attributes``). Other duplicates are reduced to one row with the lowest raw key value.
    """
    attributes = F.struct(*dimension.attributes)
    deduplicated = checkpoint(
        _with_match_key(staged, dimension)
        .groupBy(*dimension.match_columns)
        .agg(
            F.min(F.struct(*dimension.natural_key)).alias("spelling"),
            F.min(attributes).alias("attributes"),
            (F.min(attributes) != F.max(attributes)).alias("conflicting"),
        )
    )
    conflicts = deduplicated.where("conflicting").select(
        *dimension.match_columns, "conflicting"
    )
    reason = F.when(~has_natural_key(dimension), "null_key").when(
        F.col("conflicting"), "conflicting_attributes"
    )
    flagged = lookup_join(
        staged.withColumns(build_join_keys(dimension)),
        conflicts,
        dimension.match_columns,
    )
    return ValidationResult(
        accepted=deduplicated.where("NOT conflicting").select(
            "spelling.*", "attributes.*"
        ),
        rejected=flagged.select(*staged.columns, reason.alias("reason")).where(
            F.isnotnull("reason")
        ),
    )


def merge_members(
    existing: DataFrame,
    members: DataFrame,
    dimension: Dimension,
    load_time: datetime,
    last_key: int,
    respell: str = "false",
) -> DataFrame:
    """Upsert ``members``, which must be unique by natural key, and return the full dimension.

    Matched rows keep their surrogate key and have all attributes overwritten, including with nulls. Their raw
    natural key is overwritten only if the incoming row matches the SQL predicate ``respell``. Unmatched members
    are inserted with keys above ``last_key``. Updated and inserted rows have ``load_date`` set to ``load_time``.

    The extra column ``action`` is ``inserted``, ``updated`` or ``untouched``.
    """
    join_keys = dimension.match_columns
    staged_columns = list(TABLES[dimension.staging])
    incoming = members.withColumns(build_join_keys(dimension))

    updates = incoming.select(
        *join_keys,
        F.struct(*staged_columns, F.expr(respell).alias("respell")).alias("update"),
    )
    is_updated = F.isnotnull("update")
    update_exprs = {
        **_conditional_updates(dimension.attributes, "update IS NOT NULL"),
        **_conditional_updates(dimension.natural_key, "update.respell"),
        "load_date": F.when(is_updated, timestamp(load_time)).otherwise(
            F.col("load_date")
        ),
        "action": F.when(is_updated, "updated").otherwise("untouched"),
    }
    merged = lookup_join(
        existing.withColumns(build_join_keys(dimension)), updates, join_keys
    ).withColumns(update_exprs)

    unmatched = incoming.join(member_keys(existing, dimension), join_keys, "left_anti")
    inserted = assign_surrogate_keys(
        unmatched.select(*join_keys, *staged_columns),
        dimension.key,
        join_keys,
        last_key,
    )
    inserted = inserted.withColumns(
        {"load_date": timestamp(load_time), "action": F.lit("inserted")}
    )

    columns = [*TABLES[dimension.table], "action"]
    return merged.select(*columns).unionByName(inserted.select(*columns))


def detect_changes(
    existing: DataFrame, staged: DataFrame, dimension: Dimension
) -> DataFrame:
    """Classify each staged row by comparing it with the existing dimension.

    ``change_type`` is ``invalid`` (part of the key is null), ``new``, ``changed`` or ``unchanged``.
    For a changed row, ``changed_columns`` lists the attributes that differ.
    """
    current = (
        _with_match_key(existing, dimension)
        .groupBy(*dimension.match_columns)
        .agg(F.min_by(F.struct(*dimension.attributes), dimension.key).alias("stored"))
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.expr(f"if({name} <=> stored.{name}, NULL, '{name}')")
            for name in dimension.attributes
        ),
    )
    change_type = (
        F.when(~has_natural_key(dimension), "invalid")
        .when(F.isnull("stored"), "new")
        .when(F.isnotnull("changed_columns"), "changed")
        .otherwise("unchanged")
    )
    return (
        lookup_join(
            staged.withColumns(build_join_keys(dimension)),
            current,
            dimension.match_columns,
        )
        .withColumn(
            "changed_columns",
            F.when(F.isnotnull("stored"), F.nullif(changed_columns, F.lit(""))),
        )
        .select(*staged.columns, change_type.alias("change_type"), "changed_columns")
    )


def _with_match_key(df: DataFrame, dimension: Dimension) -> DataFrame:
    return df.where(has_natural_key(dimension)).withColumns(build_join_keys(dimension))


def _conditional_updates(columns: Sequence[str], condition: str) -> dict[str, Column]:
    return {name: F.expr(f"if({condition}, update.{name}, {name})") for name in columns}
