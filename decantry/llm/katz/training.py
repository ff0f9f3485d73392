"""Train a Katz backoff model one n-gram order at a time, without pruning rare n-grams."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.llm.arrays import (
    list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_starts,
    slice_by_size,
)
from decantry.llm.batches import CHUNK_SIZE
from decantry.llm.katz.corpus import tokenize, extract_training_ngrams
from decantry.llm.katz.estimates import (
    MAX_DISCOUNTED_COUNT,
    ModelMetadata,
    good_turing_discounts,
    normalise,
)
from decantry.llm.katz.model import KatzModel, iter_rows
from decantry.llm.katz.parcels import (
    Columns,
    partition_by_shard,
    distinct_rows,
    pack,
    pack_floats,
    unpack,
)
from decantry.llm.scratch import (
    ScratchDirectory,
    freeing_shuffles,
    checkpoint_to_parquet,
)
from decantry.llm.workers import BATCH_BYTES
from decantry.operators.ranking import assign_surrogate_keys
from decantry.session import resolve_output_dir
from decantry.sources.folders import create_file

SHARD_TOKENS = 1 << 20

_COUNT_HISTOGRAM_SIZE = MAX_DISCOUNTED_COUNT + 2
_CONTEXTS_SCHEMA = "shard long, contexts array<binary>, weights binary"
_PARTIAL_SUMS_SCHEMA = (
    "shares array<struct<words array<long>, total long, freed double, lower double>>"
)


def train_katz(
    docs: DataFrame,
    order: int = 2,
    folder: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BATCH_BYTES,
) -> KatzModel:
    """Train on all documents and write the model to a new ``folder``.

    Null texts are treated as empty and duplicate rows are counted separately. Each shard covers
    about ``shard_tokens`` tokens. A model trained on no text assigns probability 1 to every text.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        blocks = tokenize(docs, F.lit(True), block_bytes)
        return _train(blocks, order, folder, shard_tokens, scratch)[0]


def train_and_score(
    docs: DataFrame,
    is_training: Column,
    order: int = 2,
    folder: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BATCH_BYTES,
) -> tuple[KatzModel, DataFrame]:
    """Train on rows where ``is_training`` is true and score all rows, reading the texts once.

    The scores match the output of ``KatzModel.score``, plus a ``training`` column.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        blocks = tokenize(docs, is_training, block_bytes)
        model, corpus = _train(blocks, order, folder, shard_tokens, scratch)
        return model, scratch.result(model.score_blocks(corpus))


def _train(
    blocks: DataFrame,
    order: int,
    folder: str | None,
    shard_tokens: int,
    scratch: ScratchDirectory,
) -> tuple[KatzModel, DataFrame]:
    spark = blocks.sparkSession
    with ScratchDirectory(spark) as unigram_scratch:
        blocks = unigram_scratch.store(blocks)
        model = _build_unigram_model(
            blocks, resolve_output_dir(spark, folder), shard_tokens, unigram_scratch
        )
        corpus = scratch.store(model.encode(blocks))
    while model.outline.order < order:
        model = _train_next_order(model, corpus)
    create_file(
        spark, f"{model.folder}/outline.json", json.dumps(asdict(model.outline))
    )
    return model, corpus


def _build_unigram_model(
    blocks: DataFrame, folder: str, shard_tokens: int, scratch: ScratchDirectory
) -> KatzModel:
    word_counts = scratch.store(
        blocks.select(F.inline(F.arrays_zip("words", "counts")))
        .filter("counts > 0")
        .groupBy(F.col("words").alias("word"))
        .agg(F.sum("counts").alias("count"))
    )
    with freeing_shuffles(blocks.sparkSession):
        vocabulary = assign_surrogate_keys(word_counts, [F.desc("count"), "word"], "id")
    checkpoint_to_parquet(vocabulary, f"{folder}/vocabulary")
    count_histogram = dict(word_counts.groupBy("count").agg(F.count("*")).collect())
    counts = sorted(count_histogram, reverse=True)
    outline = ModelMetadata(
        texts=blocks.select(F.explode("training")).filter("col").count(),
        step_counts=counts,
        step_words=[count_histogram[count] for count in counts],
        shard_tokens=shard_tokens,
        discounts=[
            good_turing_discounts(
                [count_histogram.get(r, 0) for r in range(_COUNT_HISTOGRAM_SIZE)]
            )
        ],
    )
    return KatzModel(blocks.sparkSession, folder, outline)


def _train_next_order(shorter: KatzModel, corpus: DataFrame) -> KatzModel:
    """Extend the lower-order model ``shorter`` by one n-gram order."""
    order = shorter.outline.order + 1
    ngrams = checkpoint_to_parquet(
        _count_ngrams(corpus, shorter.outline, order),
        f"{shorter.folder}/ngrams/order={order}",
    )
    count_histogram = ngrams.agg(
        *(F.sum(F.col("tally")[count]) for count in range(_COUNT_HISTOGRAM_SIZE))
    ).first()
    discounts = good_turing_discounts(
        [num_ngrams or 0 for num_ngrams in count_histogram]
    )
    outline = replace(
        shorter.outline, discounts=[*shorter.outline.discounts, discounts]
    )

    with ScratchDirectory(shorter.spark) as scratch:
        context_sums = scratch.store(
            shorter.evaluate(
                ngrams.select(F.col("shard").alias("holder"), "grams"),
                lambda shard: unpack(shard["grams"], order + 1)[0][1:-1],
                partial(_sum_by_context, outline),
                f"{_CONTEXTS_SCHEMA}, {_PARTIAL_SUMS_SCHEMA}",
            )
        )
        split_contexts = (
            context_sums.select(F.inline("shares"))
            .groupBy("words")
            .agg(*(F.sum(name).alias(name) for name in ("total", "freed", "lower")))
            .mapInArrow(partial(_normalise_split_contexts, outline), _CONTEXTS_SCHEMA)
        )
        contexts = context_sums.drop("shares").union(split_contexts)
        checkpoint_to_parquet(contexts, f"{shorter.folder}/contexts/order={order}")
    return replace(shorter, outline=outline)


def _count_ngrams(corpus: DataFrame, outline: ModelMetadata, order: int) -> DataFrame:
    """Return each shard's sorted n-grams, their counts and a histogram of the low counts."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            ngrams, inverse = distinct_rows(extract_training_ngrams(block, order))
            if len(inverse):
                shards, packed = partition_by_shard(
                    [*ngrams, np.bincount(inverse)], outline.shards_of(ngrams)
                )
                yield pa.record_batch({"shard": shards, "grams": packed})

    def merge_counts(partials: pa.Table) -> pa.Table:
        (*ngrams, partial_counts), _ = unpack(
            partials["grams"].combine_chunks(), order + 1
        )
        ngrams, inverse = distinct_rows(ngrams)
        counts = np.bincount(inverse, partial_counts).astype(np.int64)
        count_histogram = np.bincount(
            counts[counts < _COUNT_HISTOGRAM_SIZE], minlength=_COUNT_HISTOGRAM_SIZE
        )
        return pa.table(
            {
                "shard": partials["shard"][:1],
                "grams": pack([*ngrams, counts]),
                "tally": [count_histogram],
            }
        )

    return (
        corpus.mapInArrow(count_per_block, "shard long, grams array<binary>")
        .groupBy("shard")
        .applyInArrow(
            merge_counts, "shard long, grams array<binary>, tally array<long>"
        )
    )


def _sum_by_context(
    outline: ModelMetadata, shard: pa.RecordBatch, _: Columns, shorter: np.ndarray
) -> pa.RecordBatch:
    """Normalise shard-local contexts and emit partial sums for contexts split across shards."""
    (*ngrams, counts), _ = unpack(shard["grams"], outline.order + 1)
    context_starts = run_starts(*ngrams[:-1])
    contexts = [words[context_starts] for words in ngrams[:-1]]
    backoff_mass = counts - outline.discounted(outline.order, counts)
    sums = [
        np.add.reduceat(values, context_starts)
        for values in (counts, backoff_mass, shorter)
    ]

    is_local = outline.pieces_of(contexts) == 1
    divisors, weights = normalise(*(values[is_local] for values in sums))
    split_contexts = np.stack(contexts, axis=1)[~is_local]
    words = list_array(
        split_contexts.ravel(), np.arange(len(split_contexts) + 1) * len(contexts)
    )
    partial_sums = pa.StructArray.from_arrays(
        [words, *(values[~is_local] for values in sums)],
        ["words", "total", "freed", "lower"],
    )
    return pa.record_batch(
        {
            "shard": shard["holder"],
            "contexts": pack([*(words[is_local] for words in contexts), divisors]),
            "weights": pack_floats(weights, np.r_[0, len(weights)]),
            "shares": list_array(partial_sums, np.r_[0, len(partial_sums)]),
        }
    )


def _normalise_split_contexts(
    outline: ModelMetadata, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Normalise contexts split across shards and replicate the result to each of those shards."""
    for batch in filter(len, batches):
        contexts = batch["words"].flatten().to_numpy().reshape(len(batch), -1).T
        divisors, weights = normalise(
            *(batch[name].to_numpy() for name in batch.schema.names[1:])
        )
        num_splits = outline.pieces_of(contexts)
        for chunk in slice_by_size(num_splits, CHUNK_SIZE):
            row_idx = chunk.start + offsets_to_parent_indices(
                counts_to_offsets(num_splits[chunk])
            )
            split_idx = concat_ranges(
                np.zeros_like(num_splits[chunk]), num_splits[chunk]
            )
            words = [column[row_idx] for column in contexts]
            offsets = np.arange(len(row_idx) + 1)
            yield pa.record_batch(
                {
                    "shard": outline.shards_of([*words, split_idx]),
                    "contexts": pack([*words, divisors[row_idx]], offsets),
                    "weights": pack_floats(weights[row_idx], offsets),
                }
            )
