"""Test that each pipeline stage handles its target documents and leaves the others unchanged."""

import pytest

import corpus_pipeline
from gridledger.sources.storage import materialize
from tests.llm.brute_force import encode_text
from tests.llm.corpus import (
    generate_edge_case_texts,
    generate_prose,
    create_dirty_documents,
    with_conflicting_columns,
    words,
)
from tests.support import create_dataframe, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = generate_prose(60, 900)
ITEM = generate_prose(30, 901)
CLEAN_DOCS = {doc_id: generate_prose(80 + doc_id, doc_id) for doc_id in range(60)} | {
    60: f"{generate_prose(90, 60)}\n{PASSAGE}"
}
# The low-quality and toxic texts are synthetic test data.
LOW_QUALITY_DOCS = {
    doc_id: "!! ".join(words(20, doc_id) * 5).upper() for doc_id in range(100, 110)
}
TOXIC_DOCS = {
    doc_id: f"{generate_prose(80, doc_id)} Pathetic idiot."
    for doc_id in range(110, 118)
}
REJECTED_DOCS = LOW_QUALITY_DOCS | TOXIC_DOCS | {120: None, 121: " "}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: f"{CLEAN_DOCS[2]} And more."}
SHARED_PASSAGE_DOCS = {
    300: f"{generate_prose(70, 300)} {PASSAGE} {generate_prose(70, 301)}"
}
CONTAMINATED_DOCS = {400: f"{generate_prose(70, 400)} {ITEM} {generate_prose(70, 401)}"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN_DOCS
        | REJECTED_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
    )
    docs = create_dataframe(
        spark,
        SCHEMA,
        [
            (doc_id, text, None, "web", text and len(text))
            for doc_id, text in texts.items()
        ],
    )
    with_conflicting_columns(docs).write.parquet(str(corpus_dir / "documents.parquet"))
    benchmark_items = [
        (1, ITEM),
        *[(item_id, generate_prose(30, item_id)) for item_id in range(910, 930)],
    ]
    create_dataframe(
        spark, "item_id bigint, text string", benchmark_items
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(116)]
    create_dataframe(spark, "doc_id bigint, toxic int", labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_output(
    spark, tables, byte_tokenizer, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, corpus_dir):
            stage_inputs.append(docs.toArrow())
            return stage(spark, docs, corpus_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed = corpus_pipeline.run(spark, tables)
    trimmed_docs = {300: f"{generate_prose(70, 300)} {generate_prose(70, 301)}"}
    expected = [
        CLEAN_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS | SHARED_PASSAGE_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS | trimmed_docs | CONTAMINATED_DOCS,
        CLEAN_DOCS | trimmed_docs,
    ]
    for docs, texts in zip(stage_inputs[1:], expected, strict=True):
        assert docs.column_names == stage_inputs[0].column_names
        assert collect_sorted_rows(docs, "doc_id", "text", "n_chars") == [
            (doc_id, text, len(text)) for doc_id, text in texts.items()
        ]
        assert set(
            collect_sorted_rows(docs, "lang", "source", "kept", "spans", "row")
        ) == {(None, "web", *["extra"] * 3)}
    expected_lengths = [
        (doc_id, len(encode_text(byte_tokenizer, text)) + 1)
        for doc_id, text in expected[-1].items()
    ]
    assert collect_sorted_rows(packed, "doc_id", "length") == expected_lengths


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("minhash_near_dedup", {3, 5, 2**63 - 1}),
        ("substring_dedup", {5}),
        ("benchmark_decontamination", set()),
        ("best_fit_packing", set()),
    ],
)
def test_downstream_stage_handles_edge_case_rows(spark, tables, name, dropped):
    result = dict(corpus_pipeline.STAGES)[name](
        spark,
        materialize(create_dirty_documents(spark, generate_edge_case_texts())),
        tables,
    )
    assert {doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")} == set(
        generate_edge_case_texts()
    ) - dropped


def test_quality_stage_handles_edge_case_rows(spark, tables):
    filtered_docs = corpus_pipeline.filter_quality(
        spark, create_dirty_documents(spark, generate_edge_case_texts()), tables
    )
    doc_ids = {doc_id for (doc_id,) in collect_sorted_rows(filtered_docs, "doc_id")}
    assert doc_ids >= {None, 5, 6, 10} and not doc_ids & {-5, 0, 1, 8, 11}


def test_empty_corpus_produces_no_sequences(spark, tables, tmp_path):
    create_dataframe(spark, SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for name in ("benchmark.parquet", "labels.parquet"):
        spark.read.parquet(f"{tables}/{name}").write.parquet(str(tmp_path / name))
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
