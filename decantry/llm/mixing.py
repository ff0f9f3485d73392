"""Mix sources to target weights using capped water-filling.

A word budget is allocated by weight, with each source capped at a maximum number of epochs. Any
excess is redistributed to the other sources by weight until every target is feasible. Each source
is then repeated once per full epoch, and a seeded sample covers the fractional epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.llm.batches import with_struct_fields
from decantry.llm.scratch import broadcast_if_small
from decantry.llm.words import count_words
from decantry.llm.workers import prepare_workers
from decantry.operators.ranking import assign_surrogate_keys
from decantry.session import checkpoint_rows

# Each source's documents are bucketed by a seeded hash, and sampling selects whole buckets.
# Even the largest source can therefore be planned from this many word counts, without a sort.
NUM_BUCKETS = 1_024


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by code point, null last."""
    sources = docs.select("source").distinct()
    indexed_sources = assign_surrogate_keys(
        sources, [F.col("source").asc_nulls_last()], "place", start=0
    )
    weight = F.get(
        F.lit([*map(float, cycle)]), (F.col("place") % len(cycle)).cast("int")
    )
    return indexed_sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_epochs: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's repeat count; ``weights`` has ``source`` and ``weight`` columns.

    The budget is ``total_epochs`` times the total word count. Adds ``size`` (word count, 0 for null
    text), ``source_size``, the source's ``target``, ``repeats`` and ``taken`` (``size * repeats``).
    Documents are never split, so a source may miss its target by up to half the size of its
    smallest unselected bucket.

    A null source is treated like any other. Multiple weights for a source are summed; a source with
    no positive weight or no words contributes nothing. Duplicate rows are counted separately but
    get the same repeat count. The plan depends on the seed and the rows, not on their order or
    partitioning.
    """
    prepare_workers(docs.sparkSession)
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), F.lit(NUM_BUCKETS)
    )
    word_count = count_words(docs["text"])
    bucket_sizes = docs.groupBy("source", bucket.alias("lot")).agg(
        F.sum(word_count).alias("words")
    )
    sizes_and_weights = bucket_sizes.unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources = checkpoint_rows(
        sizes_and_weights.groupBy("source").agg(
            F.coalesce(F.sum("words"), F.lit(0)).alias("source_size"),
            F.greatest(F.sum("weight"), F.lit(0)).cast("double").alias("weight"),
            F.collect_list(F.when(F.isnotnull("lot"), F.struct("lot", "words"))).alias(
                "lots"
            ),
        )
    )
    source_targets = sources.withColumn(
        "target", _water_fill(sources, total_epochs, max_epochs)
    )
    plan = broadcast_if_small(checkpoint_rows(_repeats_by_bucket(source_targets)))

    plan_fields = F.struct(
        word_count.alias("size"),
        *(plan[name] for name in ("source_size", "target", "repeats")),
        (word_count * plan["repeats"]).alias("taken"),
    )
    joined = docs.join(
        plan, docs["source"].eqNullSafe(plan["of_source"]) & (bucket == plan["lot"])
    )
    return with_struct_fields(joined, plan_fields, keep=docs["*"])


def repeat_documents(planned_docs: DataFrame) -> DataFrame:
    """Explode each row of a mix plan into ``repeats`` copies with a 1-based ``epoch`` column."""
    epochs = F.explode(F.sequence(F.lit(1), F.col("repeats")))
    return planned_docs.filter("repeats > 0").withColumn("epoch", epochs)


def _water_fill(sources: DataFrame, total_epochs: float, max_epochs: float) -> Column:
    """Compute each source's target. Each pass caps more sources and redistributes the excess."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    is_capped = F.lit(False)
    prev_num_capped = None
    target = F.lit(0.0)
    while True:
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped:
            return target
        if not uncapped_weight:
            return F.when(is_capped, cap).otherwise(0.0)
        allocation = (
            weight * (total_epochs * total_words - capped_words) / uncapped_weight
        )
        is_capped = is_capped | (allocation > cap)
        prev_num_capped = num_capped
        target = F.least(allocation, cap)


def _repeats_by_bucket(sources: DataFrame) -> DataFrame:
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    select_buckets_udf = F.udf(choose_lots, "array<boolean>", useArrow=True)
    with_sorted_buckets = sources.withColumn("lots", F.sort_array("lots"))
    selected = select_buckets_udf(
        "lots.words", F.col("target") - full_epochs * F.col("source_size")
    )
    return (
        with_sorted_buckets.withColumn("chosen", selected)
        .select(
            "source", "source_size", "target", F.inline(F.arrays_zip("lots", "chosen"))
        )
        .select(
            F.col("source").alias("of_source"),
            "lots.lot",
            "source_size",
            "target",
            (full_epochs + F.col("chosen").cast("int")).alias("repeats"),
        )
    )


def choose_lots(sizes: Sequence[int], wanted: float) -> list[bool]:
    """Return a mask of buckets whose total size approximates ``wanted``.

    Greedily selects each bucket that fits, in order, then adds the smallest remaining bucket if
    that brings the total closer to the target.
    """
    selected = []
    for size in sizes:
        selected.append(bool(0 < size <= wanted))
        wanted -= size * selected[-1]
    remaining = [(size, i) for i, size in enumerate(sizes) if size and not selected[i]]
    if remaining and min(remaining)[0] < 2 * wanted:
        selected[min(remaining)[1]] = True
    return selected
