"""Five-stage pipeline that turns raw documents into training tokens.

Each stage consumes the full output of the previous one. Outputs are checkpointed as Parquet on
shared storage, so losing an executor never triggers recomputation of an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.llm.byte_bpe import ByteBPE
from decantry.llm.language_id import identify_languages, train_language_filters
from decantry.llm.mixing import repeat_documents
from decantry.llm.near_duplicates import drop_near_duplicates
from decantry.llm.pii import redact_pii
from decantry.llm.queries import plan_standard_mix, read_corpus_table
from decantry.llm.scratch import ScratchDirectory, checkpoint_to_parquet
from decantry.session import resolve_output_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Minimum fraction of n-grams that must match one language. Filters out junk and mixed-language text.
MIN_LANGUAGE_SCORE = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    If no rows are labelled, every document that contains a letter is kept.
    """
    filters = train_language_filters(docs)
    is_known = (
        F.col("score") >= MIN_LANGUAGE_SCORE
        if filters.languages
        else docs.text.rlike(r"\pL")
    )
    return identify_languages(docs, filters).filter(is_known).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Texts with no words are all kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted = redact_pii(docs.select(*DOCUMENT_COLUMNS))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard mix, emitting zero, one or two rows per document."""
    return repeat_documents(plan_standard_mix(docs)).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``ids``. Null or empty text yields an empty array."""
    encoded = ByteBPE(spark).encode(docs, offsets=False)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("pii", redact),
    ("mixing", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents.parquet`` in ``sf_dir`` and return the tokenized documents.

    The result is written to ``output_dir``, a new directory that is on shared storage by default.
    """
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchDirectory(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return checkpoint_to_parquet(
            final_stage(spark, docs, sf_dir), resolve_output_dir(spark, output_dir)
        )
