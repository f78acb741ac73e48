"""Test the predefined corpus queries on sample data: SQL parity, held-out accuracy and query plans."""

import re
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

from demandyard.llm import queries, queries_sql
from tests.comparing import assert_same_rows, collect_tuples


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.license_findings, queries_sql.LICENSE_FAMILY_PLACES),
        (queries.archived_pages, queries_sql.ARCHIVE_RECORD_TYPES),
        (queries.quality_rule_verdicts, queries_sql.TEXT_STATISTICS),
    ],
    ids=["nearest embeddings", "licenses", "archive", "quality rules"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    expected = run_sql(sample_dir, statement)
    assert expected.num_rows
    assert_same_rows(query(spark, sample_dir).select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("query", "label", "fold", "accuracy"),
    [
        (queries.quality_scores, "quality", (0, 5), 0.95),
        (queries.toxicity_scores, "toxic", (2, 4), 0.93),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, fold, accuracy
):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    scored = collect_tuples(query(spark, sample_dir), "doc_id held_out score predicted")
    held_out_ids = [
        doc_id
        for doc_id, *_ in scored
        if zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0]
    ]
    assert [doc_id for doc_id, is_held_out, *_ in scored if is_held_out] == held_out_ids
    assert all(predicted == (score >= 0.3) for *_, score, predicted in scored)

    true_labels = dict(collect_tuples(labels_df, f"doc_id {label}"))
    correct = [
        predicted == true_labels[doc_id]
        for doc_id, is_held_out, _, predicted in scored
        if is_held_out and doc_id in true_labels
    ]
    assert sum(correct) >= accuracy * len(correct)

    flipped_label = F.when(
        F.col("doc_id").isin(held_out_ids), 1 - F.col(label)
    ).otherwise(F.col(label))
    labels_df.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    texts_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    texts_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rescored = collect_tuples(query(spark, str(tmp_path)), "doc_id score")
    assert [score for _, score in rescored] == pytest.approx(
        [score for _, _, score, _ in scored], abs=1e-9
    )


@pytest.mark.parametrize(
    "query", [queries.license_findings, queries.quality_rule_verdicts]
)
def test_rules_and_scans_use_built_in_functions_only(spark, sample_dir, capsys, query):
    query(spark, sample_dir).explain()
    assert not re.search(
        "EvalPython|InPandas|InArrow|ExistingRDD|Cartesian|NestedLoop",
        capsys.readouterr().out,
    )


def test_source_mixture_matches_target_weights(spark, sample_dir):
    counts = dict(
        queries.source_mixture(spark, sample_dir).groupBy("source").count().collect()
    )
    weights = dict.fromkeys(counts, 1) | queries.SOURCE_WEIGHTS
    total = queries.read_table(spark, sample_dir, "documents").count()
    assert sum(counts.values()) == total
    assert all(
        abs(count - total * weights[source] / sum(weights.values())) < 4
        for source, count in counts.items()
    )
