"""Test the corpus pipeline on a synthetic corpus with a known outcome for each document."""

from collections import Counter

import pytest

import corpus_pipeline
from demandyard.operators.frames import literal_dataframe
from demandyard.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    insulting,
    junk,
    prose,
    with_conflicting_columns,
)

TOXIC = range(40)
JUNK = range(40, 85)
CLEAN = range(85, 245)
LONG = prose(7, 30_000)
DUPLICATE_TEXTS = {300: LONG, 301: LONG, 302: f"{LONG} Tare.", 303: prose(85)}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: make_text(n)
        for make_text, ids in ((insulting, TOXIC), (junk, JUNK), (prose, CLEAN))
        for n in ids
    }
    labels = [(n, int(n not in JUNK), int(n in TOXIC)) for n in texts]
    rows = [
        (n, text, "src0" if n % 2 else None)
        for n, text in (texts | DUPLICATE_TEXTS).items()
    ]
    make_documents_df(spark, rows).coalesce(2).write.parquet(
        str(data_dir / "documents.parquet")
    )
    literal_dataframe(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    corpus_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    edge_case_df = make_documents_df(
        spark, [(None, text, None) for text in EDGE_CASE_TEXTS]
    )
    docs_df = with_conflicting_columns(
        corpus_df.union(edge_case_df).union(corpus_df.where("doc_id = 100")),
        "score position document token_ids",
    )
    columns, stage_outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.columns == columns
            and docs_df.where("score <> 'own' OR position <> 'own'").isEmpty()
        )
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        stage_outputs[name] = Counter(
            map(tuple, docs_df.select("doc_id", "source").collect())
        )

    def get_doc_ids(stage_name):
        return sorted(
            doc_id
            for doc_id, _ in stage_outputs[stage_name].elements()
            if doc_id is not None
        )

    assert get_doc_ids("toxicity") == sorted([*JUNK, *CLEAN, *DUPLICATE_TEXTS, 100])
    assert get_doc_ids("quality_classifier") == sorted([*CLEAN, *DUPLICATE_TEXTS, 100])
    assert get_doc_ids("simhash_near_dedup") == [*CLEAN, 300]
    deduplicated = stage_outputs["simhash_near_dedup"]
    mixed = stage_outputs["source_mixing"]
    assert mixed.total() == deduplicated.total() and mixed.keys() < deduplicated.keys()
    assert (
        abs(
            sum(source == "src0" for _, source in mixed.elements())
            - 0.8 * mixed.total()
        )
        < 4
    )
    assert (
        stage_outputs["byte_bpe"] == mixed
        and docs_df.where(
            "NOT decodes_to_text OR n_tokens <> size(token_ids)"
        ).isEmpty()
    )


def test_mixing_upsamples_rare_source_to_target_weight(spark, corpus_dir):
    docs_df = make_documents_df(
        spark, [(n, "text", "src0" if n < 2 else "web") for n in range(200)]
    )
    mixed_df = corpus_pipeline.mix_to_target_weights(spark, docs_df, corpus_dir)
    assert Counter(row.source for row in mixed_df.collect()) == {"src0": 160, "web": 40}


def test_end_to_end_run_keeps_only_clean_documents(spark, corpus_dir):
    encoded = corpus_pipeline.run(spark, corpus_dir).collect()
    assert len(encoded) == len(CLEAN) + 1 and {row.doc_id for row in encoded} <= {
        *CLEAN,
        300,
    }
    assert all(row.decodes_to_text and row.n_tokens > 0 for row in encoded)


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    literal_dataframe(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
