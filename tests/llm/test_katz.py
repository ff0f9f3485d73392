from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from decantry.llm.katz import KatzModel, train_and_score, train_katz
from decantry.llm.katz.estimates import ModelMetadata, good_turing_discounts
from decantry.llm.katz.parcels import partition_by_shard, distinct_rows, unpack
from decantry.llm.queries import score_documents
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read_dataset_rows,
    generate_text,
    split_words,
)
from tests.support import get_data_dir, create_df, rows_of


class ReferenceKatz:
    """Dictionary-based reference implementation of the textbook Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for *context, word in (ngram for text in texts for ngram in self.grams(text)):
            for offset in range(order):
                self.followers[tuple(context[offset:])][word] += 1
        self.tally = Counter(
            (len(context), count)
            for context, word_counts in self.followers.items()
            for count in word_counts.values()
        )
        self.distribution = cache(self.distribution)

    def grams(self, text):
        tokens = ["start"] * (self.order - 1) + split_words(text) + ["end"]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def discount(self, length, count):
        n = [self.tally[length, frequency] for frequency in range(7)]
        if count > 5 or n[1] <= 6 * n[6]:
            return 1
        turing_ratio = (count + 1) * n[count + 1] / (count * n[count])
        cutoff_ratio = 6 * n[6] / n[1]
        return (
            factor
            if 0 < (factor := (turing_ratio - cutoff_ratio) / (1 - cutoff_ratio)) < 1
            else 1
        )

    def distribution(self, context):
        counts = self.followers.get(context, Counter())
        discounted = {
            word: n * self.discount(len(context), n) for word, n in counts.items()
        }
        total = counts.total() + (discounted == counts)
        seen_probs = {word: mass / total for word, mass in discounted.items()}
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        seen_probs, backoff_weight = self.distribution(context)
        return seen_probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, text):
        ngrams = self.grams(text)
        counts = self.followers[()]
        denominator = counts.total() + len(counts) + 1
        return (
            len(ngrams),
            sum(ngram[-1] in counts for ngram in ngrams),
            sum(math.log10((counts[ngram[-1]] + 1) / denominator) for ngram in ngrams),
            sum(
                math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
            ),
        )


SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")


def build_corpus(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randrange(1, 120), 3_000) for _ in range(150)]
    return [*texts, *EDGE_CASE_TEXTS, *texts[:3], texts[4].upper(), "hot pair " * 3_000]


def assert_scores(result, expected):
    np.testing.assert_allclose(
        rows_of(result, *SCORE_COLUMNS), expected, rtol=1e-9, atol=1e-9
    )


@pytest.fixture(scope="module")
def trigrams(spark):
    """Train a multi-shard trigram model on many blocks and return it with its corpus scores."""
    docs = documents(spark, build_corpus(1))
    is_training = F.col("doc_id") % 4 != 0
    return train_and_score(
        docs, is_training, order=3, shard_tokens=1_500, block_bytes=6_000
    )


@pytest.fixture(scope="module")
def plain():
    return ReferenceKatz(
        [text for doc_id, text in enumerate(build_corpus(1)) if doc_id % 4], order=3
    )


def test_scores_match_reference(trigrams, plain):
    model, scores = trigrams
    assert model.outline.shards > 5
    assert all(factors[1] < 1 for factors in model.outline.discounts)
    assert_scores(
        scores,
        [(doc_id, *plain.row(text)) for doc_id, text in enumerate(build_corpus(1))],
    )


def test_loaded_model_scores_larger_unseen_corpus(spark, trigrams, plain):
    texts = build_corpus(2) * 3
    scores = KatzModel.load(spark, trigrams[0].folder).score(
        documents(spark, texts), 20_000
    )
    assert_scores(
        scores, [(doc_id, *plain.row(text)) for doc_id, text in enumerate(texts)]
    )


def test_trains_unigram_model_in_custom_directory(spark, tmp_path):
    model = train_katz(
        documents(spark, build_corpus(1)), order=1, folder=f"{tmp_path}/model"
    )
    reference = ReferenceKatz(build_corpus(1), order=1)
    texts = build_corpus(2)
    assert (tmp_path / "model/outline.json").exists()
    expected = [(doc_id, *reference.row(text)) for doc_id, text in enumerate(texts)]
    assert_scores(model.score(documents(spark, texts)), expected)


def test_conditional_distributions_sum_to_one(spark, trigrams):
    model, _ = trigrams
    word_ids = np.arange(1, model.outline.unknown + 1)
    context_word_ids = [0, 1, 2, 3, 9, 400, model.outline.unknown]
    pairs = [
        (first, second) for first in context_word_ids for second in context_word_ids
    ]
    contexts = create_df(
        spark, "holder long, a long, b long", [(n, *p) for n, p in enumerate(pairs)]
    )
    sums = model.evaluate(
        contexts,
        lambda row: [
            *(np.full(len(word_ids), row[name][0].as_py()) for name in "ab"),
            word_ids,
        ],
        lambda row, ngrams, probs: pa.record_batch({"total": [probs.sum()]}),
        "total double",
    )
    np.testing.assert_allclose(rows_of(sums), np.ones((len(pairs), 1)), atol=1e-12)


def test_report_trains_on_six_sevenths_of_documents(spark):
    rows = sorted((row["doc_id"], row["text"]) for row in read_dataset_rows())
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    reference = ReferenceKatz(
        [text for doc_id, text in rows if not held_out[doc_id]], order=2
    )
    result = score_documents(spark, get_data_dir("sf0.001"))
    assert_scores(result, [(doc_id, *reference.row(text)) for doc_id, text in rows])
    train_tokens = reference.followers[()].total()
    assert rows_of(result, "doc_id", "held_out", "train_tokens") == [
        (doc_id, held_out[doc_id], train_tokens) for doc_id, _ in rows
    ]


@pytest.mark.parametrize("rows", [[], [(None, "a b"), (1, None), (1, None)]])
def test_log_probabilities_are_zero_without_training_data(spark, rows):
    _, scores = train_and_score(create_df(spark, DOCUMENT_SCHEMA, rows), F.lit(None))
    assert rows_of(scores, *SCORE_COLUMNS) == [
        (doc_id, len(split_words(text)) + 1, 0, 0, 0) for doc_id, text in rows
    ]


def test_total_discount_equals_singleton_count():
    count_of_counts = [0, 2_000, 450, 190, 105, 68, 48]
    factors = good_turing_discounts(count_of_counts)
    assert sum(
        (1 - factors[r]) * r * count_of_counts[r] for r in range(7)
    ) == pytest.approx(count_of_counts[1])


def test_frequent_context_is_distributed_across_all_shards():
    metadata = ModelMetadata(1, [50_000, 1], [1, 100_000], 10_000, [])
    word_ids = np.arange(2, 50_002)
    shard_sizes = np.bincount(metadata.shards_of([np.ones_like(word_ids), word_ids]))
    assert len(shard_sizes) == metadata.shards and np.ptp(shard_sizes) <= 1
    assert len(set(metadata.shards_of([np.full_like(word_ids, 7), word_ids]))) == 1


@given(st.lists(st.tuples(*[st.integers(0, 1 << 40)] * 3), min_size=1))
def test_rows_round_trip_through_deduplication_and_sharding(rows):
    columns, inverse_indices = distinct_rows(
        [np.array(column) for column in zip(*rows)]
    )
    assert list(zip(*columns)) == sorted(set(rows))
    assert list(zip(*(column[inverse_indices] for column in columns))) == rows
    _, packed_batches = partition_by_shard(columns, columns[1] % 3)
    assert list(zip(*unpack(packed_batches, 3)[0])) == sorted(
        set(rows), key=lambda r: (r[1] % 3, r)
    )
