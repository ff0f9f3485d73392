from __future__ import annotations

import random
from collections import Counter

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, keep_known_languages, run
from decantry.llm.byte_bpe import ByteBPE
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    apply_random_edits,
    with_conflicting_columns,
)
from tests.llm.test_language_id import generate_language_text
from tests.support import create_df, rows_of

NUM_CLEAN_DOCUMENTS = 60


def build_corpus() -> list[tuple]:
    rng = random.Random(11)
    rows = [
        (
            i,
            generate_language_text(rng, f"l{i % 2}", 200),
            f"l{i % 2}",
            [None, "a", "b"][i % 3],
        )
        for i in range(NUM_CLEAN_DOCUMENTS - 3)
    ]
    # The email address is synthetic test data.
    rows.append(
        (57, f"{generate_language_text(rng, 'l0', 90)} jo@mail.example", "l0", "a")
    )
    rows.append((58, generate_language_text(rng, "l1", 9), None, "b"))
    rows.append((59, generate_language_text(rng, "l1", 50_000), "l1", "a"))
    duplicates = [rows[0], (100, *rows[1][1:]), (None, *rows[2][1:])]
    duplicates.append((101, apply_random_edits(rng, rows[3][1], 2), "l1", "b"))
    rejected = [
        (200, None, "l0"),
        (201, "", "l0"),
        (202, "1 2 3", "l1"),
        (203, "xqw jvh qqq"),
    ]
    return [*rows, *duplicates, *rejected]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict:
    """Run each stage with extra, conflicting input columns and return the outputs by stage name."""
    output_dir = tmp_path_factory.mktemp("stages")
    docs = create_df(spark, DOCUMENT_SCHEMA, build_corpus())
    stage_outputs = {}
    for name, stage in STAGES:
        stage(spark, with_conflicting_columns(docs), str(output_dir)).write.parquet(
            f"{output_dir}/{name}"
        )
        docs = stage_outputs[name] = spark.read.parquet(f"{output_dir}/{name}")
    return stage_outputs


def test_intermediate_stages_preserve_document_schema(spark, outputs):
    expected = create_df(spark, DOCUMENT_SCHEMA, []).dtypes
    assert [name for name, _ in expected] == list(DOCUMENT_COLUMNS)
    assert [outputs[name].dtypes for name, _ in STAGES[:-1]] == [expected] * 4


def test_language_id_drops_only_unknown_languages(outputs):
    id_counts = Counter(
        doc_id for (doc_id,) in rows_of(outputs["language_id"], "doc_id")
    )
    assert id_counts == Counter(row[0] for row in build_corpus()[:-4])


def test_near_dedup_keeps_one_document_per_group(outputs):
    assert (
        rows_of(outputs["near_dedup"], *DOCUMENT_COLUMNS[:4])
        == build_corpus()[:NUM_CLEAN_DOCUMENTS]
    )


def test_pii_is_redacted_and_n_chars_is_recomputed(outputs):
    texts = [
        row[1].replace("jo@mail.example", "<EMAIL>")
        for row in build_corpus()[:NUM_CLEAN_DOCUMENTS]
    ]
    expected = [(doc_id, text, len(text)) for doc_id, text in enumerate(texts)]
    assert rows_of(outputs["pii"], "doc_id", "text", "n_chars") == expected


def test_mixing_upsamples_documents_and_tokenization_round_trips(spark, outputs):
    mixed = rows_of(outputs["mixing"], "doc_id", "text")
    assert max(Counter(mixed).values()) == 2
    assert set(mixed) <= set(rows_of(outputs["pii"], "doc_id", "text"))
    assert rows_of(outputs["byte_bpe"], "doc_id", ByteBPE(spark).decode("ids")) == mixed


def test_language_filter_without_labels_keeps_texts_containing_letters(spark):
    filtered_df = keep_known_languages(spark, documents(spark, ["é", "1", None]), "")
    assert rows_of(filtered_df, "text") == [("é",)]


@pytest.mark.parametrize("is_empty", [False, True])
def test_end_to_end_run_matches_stage_by_stage_output(
    spark, outputs, tmp_path, is_empty
):
    docs = create_df(spark, DOCUMENT_SCHEMA, [] if is_empty else build_corpus())
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert rows_of(run(spark, str(tmp_path))) == (
        [] if is_empty else rows_of(outputs["byte_bpe"])
    )
