"""Report queries that run each corpus operator on a full table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.llm.byte_bpe import ByteBPE
from decantry.llm.embedding_duplicates import find_duplicate_embeddings
from decantry.llm.katz import train_and_score
from decantry.llm.language_id import identify_languages, train_language_filters
from decantry.llm.mixing import cycled_weights, plan_mix
from decantry.llm.near_duplicates import find_near_duplicates
from decantry.llm.pii import detect_pii
from decantry.llm.repeated_passages import remove_repeated_passages

SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_EPOCHS = 1.5
MAX_EPOCHS = 2
PASSAGE_WORDS = 51
COUNTED_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` assigns a document to ``fold``; false for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def score_documents(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under a bigram model.

    The model is trained on six of seven folds; the remaining fold is flagged ``held_out``. It is
    written to ``model_dir``, which defaults to a new subdirectory of the shared directory.
    """
    docs_df = read_corpus_table(spark, data_dir)
    model, scores_df = train_and_score(
        docs_df, ~in_fold(2, 7), order=2, folder=model_dir
    )
    return scores_df.select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.outline.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings by linking same-label vectors with cosine similarity of at least 0.93."""
    return find_duplicate_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking those that share at least 75% of their five-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir)).drop("text_key")


def report_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal counts for 400-byte repeats and a hash of the remaining text.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, removed or not.
    """
    repeated_word_count = F.aggregate(
        "repeated_words",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir), words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        repeated_word_count.alias("n_repeated_words"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four folds and flagging the fifth ``held_out``."""
    docs_df = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(0, 5))
    predictions_df = identify_languages(
        docs_df, train_language_filters(docs_df.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII ``spans`` per document, with counts and a hash for ``COUNTED_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detect_pii(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def plan_standard_mix(docs_df: DataFrame) -> DataFrame:
    """Plan a 1.5-epoch mix with source weights cycling 3, 1, 2 and at most two epochs per source."""
    return plan_mix(
        docs_df, cycled_weights(docs_df, SOURCE_WEIGHTS), TOTAL_EPOCHS, MAX_EPOCHS
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    plan_df = plan_standard_mix(read_corpus_table(spark, data_dir))
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "repeats")


def round_trip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of both outputs."""
    tokenizer = ByteBPE(spark)
    return tokenizer.encode(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(tokenizer.decode_bytes("ids"), 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("last_offset"),
    )
