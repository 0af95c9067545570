"""Tests that each pipeline stage removes only the documents it targets."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from eventweir.llm.frames import checkpoint_table
from tests.compare import collect_sorted
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    documents,
    generate_text,
    encode_text,
)
from tests.tables import make_arrow_table

BENCHMARK_TEXT = generate_text(900, 30)
CLEAN_DOCUMENTS = [
    *((seed, generate_text(seed, 80), "aa", "web") for seed in range(20)),
    *(
        (seed, generate_text(seed, 80, letters="mnopqrsuvw"), "mm")
        for seed in range(20, 40)
    ),
    (40, LONG_TEXT),
    (41, f"{generate_text(41, 900)} {BENCHMARK_TEXT}"),
    (None, generate_text(42, 80)),
]
REMOVED_BY_STAGE = {
    "quality_rules": [
        (50, None),
        (51, ""),
        (52, generate_text(52, 20)),
        (53, "buy the best " * 40),
    ],
    "language_id": [(60, None), (61, " ".join(map(str, range(100, 200))))],
    "near_dedup": [
        CLEAN_DOCUMENTS[0],
        (70, CLEAN_DOCUMENTS[1][1].upper()),
        (71, f"{CLEAN_DOCUMENTS[2][1]} and more"),
    ],
    "decontamination": [(80, f"{generate_text(80, 100)} {BENCHMARK_TEXT}")],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = CLEAN_DOCUMENTS + [
        row for removed in REMOVED_BY_STAGE.values() for row in removed
    ]
    pq.write_table(make_arrow_table(DOCUMENTS_SCHEMA, rows), path / "documents.parquet")
    pq.write_table(
        make_arrow_table(BENCHMARK_SCHEMA, [(1, BENCHMARK_TEXT)]),
        path / "benchmark.parquet",
    )
    return str(path)


@pytest.mark.parametrize("name", REMOVED_BY_STAGE)
def test_filter_removes_targeted_rows_and_preserves_columns(spark, folder, name):
    input_df = documents(spark, REMOVED_BY_STAGE[name] + CLEAN_DOCUMENTS)
    result = checkpoint_table(
        dict(corpus_pipeline.STAGES)[name](spark, input_df, folder), name
    )
    assert result.dtypes == input_df.dtypes and collect_sorted(
        result
    ) == collect_sorted(documents(spark, CLEAN_DOCUMENTS))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_table(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert checkpoint_table(stage(spark, documents(spark, []), folder), name).isEmpty()


def test_run_packs_exactly_the_clean_documents(spark, folder):
    pieces_df = corpus_pipeline.run(spark, folder).selectExpr("inline(pieces)")
    token_counts = dict(collect_sorted(pieces_df.groupBy("doc_id").sum("length")))
    assert token_counts == {
        doc_id: len(encode_text(text)) + 1 for doc_id, text, *_ in CLEAN_DOCUMENTS
    }
