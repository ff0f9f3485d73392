from __future__ import annotations

import random
import string
import zlib

import pyarrow as pa
import pytest

from decantry.llm.language_id import identify_languages, train_language_filters
from decantry.llm.queries import predict_languages
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    read_dataset_rows,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, rows_of

LANGUAGES = [f"l{i:02d}" for i in range(11)]


def generate_language_text(rng: random.Random, language: str, num_words: int) -> str:
    """Generate synthetic words from a deterministic, per-language set of syllables."""
    language_rng = random.Random(language)
    syllables = [
        language_rng.choice("bcdfgklmnprstzжд") + language_rng.choice("aeiouéи")
        for _ in range(14)
    ]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def build_labelled_rows() -> list[tuple]:
    rng = random.Random(3)
    labels = [*LANGUAGES * 30, "l05"]
    rows = [
        (doc_id, generate_language_text(rng, label, 150), label)
        for doc_id, label in enumerate(labels)
    ]
    mislabelled = (None, generate_language_text(rng, "l01", 150), "l05")
    return [
        *rows,
        mislabelled,
        mislabelled,
        (1, None, "none"),
        (2, "unlabelled text", None),
    ]


@pytest.fixture(scope="module")
def filters(spark):
    return train_language_filters(
        with_conflicting_columns(
            create_df(spark, DOCUMENT_SCHEMA, build_labelled_rows())
        )
    )


def test_classifies_unseen_texts_with_more_than_eight_languages(spark, filters):
    rng = random.Random(4)
    texts = [
        generate_language_text(rng, language, 12).title() for language in LANGUAGES * 10
    ]
    predictions_df = identify_languages(documents(spark, texts), filters)
    predictions = rows_of(predictions_df, "doc_id", "lang_pred", "score")
    assert sorted(filters.languages) == LANGUAGES
    assert [language for _, language, _ in predictions] == LANGUAGES * 10
    assert all(0.6 < score <= 1 for *_, score in predictions)


def test_texts_without_letters_are_undetermined_and_ties_use_most_frequent_language(
    spark, filters
):
    rng = random.Random(5)
    long_text = f"{generate_language_text(rng, 'l02', 50_000)} {generate_language_text(rng, 'l09', 90_000)}"
    rows = [
        (None, None),
        (1, ""),
        (2, "12 + 3 … 🙂"),
        (3, "qqq"),
        (3, "qqq"),
        (4, long_text),
    ]
    predictions_df = identify_languages(
        create_df(spark, DOCUMENT_SCHEMA, rows), filters
    )
    assert rows_of(predictions_df.selectExpr("doc_id", "lang_pred", "score > 0")) == [
        *((doc_id, "und", False) for doc_id in (None, 1, 2)),
        *[(3, "l05", False)] * 2,
        (4, "l09", True),
    ]


def test_scores_correct_for_false_positives_in_saturated_filters(spark):
    saturated_filters = train_language_filters(
        create_df(spark, DOCUMENT_SCHEMA, build_labelled_rows()), 10, slot_bits=11
    )
    noise = "".join(random.Random(6).choices(string.ascii_lowercase, k=50_000))
    assert saturated_filters.false_positive_rates[: len(LANGUAGES)].min() > 0.3
    assert saturated_filters.shares(pa.array([noise])).max() < 0.1


def test_language_is_undetermined_without_training_data(spark):
    empty_filters = train_language_filters(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_filters).isEmpty()
    predictions_df = identify_languages(documents(spark, ["some text"]), empty_filters)
    assert rows_of(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_accuracy_on_held_out_documents(spark):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_dataset_rows(scale="sf0.01")
    }
    predictions = predict_languages(spark, get_data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
