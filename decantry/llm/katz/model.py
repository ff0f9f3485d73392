"""Load a persisted Katz model and score texts with it.

No task loads the full model. Each text block sends one lookup request per distinct n-gram to the
shard that owns it. The response is the n-gram's probability or, if it is unseen, its context's
backoff weight. Token probabilities are then computed from the responses by the Katz recursion.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.llm.arrays import counts_to_offsets
from decantry.llm.katz.corpus import (
    apply_vocabulary,
    grams_in,
    get_text_lengths,
    tokenize,
)
from decantry.llm.katz.estimates import ModelMetadata
from decantry.llm.katz.parcels import (
    Columns,
    partition_by_shard,
    shard_sort_order,
    distinct_rows,
    hash_rows,
    pack_floats,
    unpack,
    unpack_floats,
)
from decantry.llm.scratch import ScratchDirectory
from decantry.llm.workers import BATCH_BYTES


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored as Parquet tables under ``folder``.

    ``vocabulary`` maps each word hash to its id and count. ``ngrams`` and ``contexts`` are
    partitioned by order and hold packed batches per shard: n-grams with their counts, and contexts
    with their divisors and backoff weights. The metadata file ``outline.json`` is written last.
    """

    spark: SparkSession
    folder: str
    outline: ModelMetadata

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> KatzModel:
        metadata = json.loads(spark.read.text(f"{model_dir}/outline.json").first()[0])
        return cls(spark, model_dir, ModelMetadata(**metadata))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def score(self, docs_df: DataFrame, block_bytes: int = BATCH_BYTES) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        A text is tokenized into its words plus an end token, so null or empty text has one token.
        ``score`` is the total log10 probability, with unknown words treated as a single class.
        ``base_score`` is the same measure under an add-one smoothed unigram baseline.
        """
        with ScratchDirectory(self.spark) as scratch:
            blocks_df = scratch.store(tokenize(docs_df, F.lit(False), block_bytes))
            corpus_df = scratch.store(self.encode(blocks_df))
            return scratch.result(self.score_blocks(corpus_df).drop("training"))

    def encode(self, blocks_df: DataFrame) -> DataFrame:
        return apply_vocabulary(
            blocks_df, self.table("vocabulary"), self.outline.unknown
        )

    def score_blocks(self, corpus_df: DataFrame) -> DataFrame:
        n_tokens = (
            corpus_df.select(F.explode("lengths")).agg(F.sum("col")).first()[0] or 0
        )
        output_schema = (
            f"doc_id {corpus_df.schema['doc_ids'].dataType.elementType.simpleString()}, "
            "training boolean, n_tokens long, n_known long, base_score double, score double"
        )
        return self.evaluate(
            corpus_df,
            partial(grams_in, order=self.outline.order),
            partial(_sum_by_text, self.outline),
            output_schema,
            replicas=n_tokens // (2 * self.outline.shards * self.outline.shard_tokens)
            + 1,
        )

    def evaluate(
        self,
        df: DataFrame,
        extract_ngrams: Callable[[pa.RecordBatch], Columns],
        build_output: Callable[[pa.RecordBatch, Columns, np.ndarray], pa.RecordBatch],
        output_schema: str,
        replicas: int = 1,
    ) -> DataFrame:
        """Call ``build_output`` with each row of ``df``, its n-grams and their probabilities.

        Rows are keyed by ``holder``. Each shard's lookups are spread across ``replicas`` tasks, so
        the corpus can be much larger than the model.
        """
        metadata = self.outline

        def evaluate_row(
            row_table: pa.Table, responses: pa.Table | None = None
        ) -> pa.Table:
            (row,) = row_table.to_batches()
            grams = extract_ngrams(row)
            return pa.table(
                build_output(row, grams, _probabilities(metadata, grams, responses))
            )

        def evaluate_unigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                yield from evaluate_row(pa.table(row)).to_batches()

        def generate_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                yield from _build_lookup_requests(
                    metadata, row["holder"][0], extract_ngrams(row)
                )

        if metadata.order == 1:
            return df.mapInArrow(evaluate_unigrams, output_schema)
        requests_df = df.mapInArrow(
            generate_requests, "holder long, order int, shard long, grams array<binary>"
        ).withColumn("replica", F.pmod(F.hash("holder"), F.lit(replicas)))
        shards_df = (
            self.table("ngrams")
            .select("order", "shard", "grams")
            .unionByName(self.table("contexts"), allowMissingColumns=True)
            .withColumn("replica", F.explode(F.sequence(F.lit(0), F.lit(replicas - 1))))
        )
        group_keys = ["order", "shard", "replica"]
        responses_df = (
            requests_df.groupBy(*group_keys)
            .cogroup(shards_df.groupBy(*group_keys))
            .applyInArrow(
                lambda requests, shard: _resolve_lookup_requests(
                    metadata, requests, shard
                ),
                "asker long, order int, shard long, answers binary",
            )
        )
        cogrouped = df.groupBy("holder").cogroup(responses_df.groupBy("asker"))
        return cogrouped.applyInArrow(evaluate_row, output_schema)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _build_lookup_requests(
    outline: ModelMetadata, row_id: pa.Scalar, grams: Columns
) -> Iterator[pa.RecordBatch]:
    """Yield per-shard lookup requests for the distinct n-grams and their suffixes down to bigrams."""
    while len(grams) > 1:
        grams, _ = distinct_rows(grams)
        shard_ids, packed_grams = partition_by_shard(grams, outline.shards_of(grams))
        orders = np.full(len(shard_ids), len(grams), np.int32)
        routing_keys = {
            "holder": pa.repeat(row_id, len(shard_ids)),
            "order": orders,
            "shard": shard_ids,
        }
        yield pa.record_batch(routing_keys | {"grams": packed_grams})
        grams = grams[1:]


def _resolve_lookup_requests(
    outline: ModelMetadata, requests: pa.Table, shard: pa.Table
) -> pa.Table:
    """Return each n-gram's probability, or its context's negated backoff weight if it is unseen."""
    routing_keys = requests.select(["holder", "order", "shard"]).rename_columns(
        {"holder": "asker"}
    )
    if not len(requests):
        return routing_keys.append_column("answers", pa.array([], pa.binary()))
    order = requests["order"][0].as_py()
    (*grams, counts), _ = unpack(shard["grams"].combine_chunks(), order + 1)
    (*contexts, divisors), _ = unpack(shard["contexts"].combine_chunks(), order)
    weights = unpack_floats(shard["weights"].combine_chunks())
    seen_probs = outline.discounted(order, counts) / _look_up(
        grams[:-1], contexts, divisors, 1
    )

    query_grams, offsets = unpack(requests["grams"].combine_chunks(), order)
    responses = _look_up(query_grams, grams, seen_probs, 0.0)
    unseen = np.flatnonzero(responses == 0)
    responses[unseen] = -_look_up(
        [words[unseen] for words in query_grams[:-1]], contexts, weights, 1.0
    )
    return routing_keys.append_column("answers", pack_floats(responses, offsets))


def _look_up(
    query_keys: Columns, keys: Columns, values: np.ndarray, default: float
) -> np.ndarray:
    indices = pc.index_in(hash_rows(query_keys), pa.array(hash_rows(keys))).fill_null(
        len(values)
    )
    return np.append(values, default)[indices.to_numpy()]


def _probabilities(
    outline: ModelMetadata, grams: Columns, responses: pa.Table | None
) -> np.ndarray:
    """Compute Katz probabilities; unseen n-grams get backoff weight * lower-order probability."""
    if len(grams) == 1:
        return outline.unigram_probabilities(grams[0])
    grams, inverse_indices = distinct_rows(grams)
    order_responses = responses.filter(
        pc.equal(responses["order"], len(grams))
    ).sort_by("shard")
    lookup_values = np.empty(len(grams[0]))
    lookup_values[shard_sort_order(outline.shards_of(grams))] = unpack_floats(
        order_responses["answers"].combine_chunks()
    )
    lower_order_probs = _probabilities(outline, grams[1:], responses)
    return np.where(
        lookup_values > 0, lookup_values, -lookup_values * lower_order_probs
    )[inverse_indices]


def _sum_by_text(
    outline: ModelMetadata,
    block: pa.RecordBatch,
    grams: Columns,
    probabilities: np.ndarray,
) -> pa.RecordBatch:
    lengths = get_text_lengths(block)
    counts = outline.counts_of(grams[-1])
    starts = counts_to_offsets(lengths)[:-1]
    baseline_probs = (counts + 1) / (outline.tokens + outline.unknown)
    return pa.record_batch(
        {
            "doc_id": block["doc_ids"].flatten(),
            "training": block["training"].flatten(),
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(baseline_probs), starts),
            "score": np.add.reduceat(np.log10(probabilities), starts),
        }
    )
