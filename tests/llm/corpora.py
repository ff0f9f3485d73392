"""Small synthetic corpora and helpers for brute-force reference implementations of the operators."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decantry.session import checkpoint_rows
from tests.support import get_data_dir, create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "É é\u00a0É \u2003",
    "\0 \0",
    "🙂" * 40,
    "A" * 3_000,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    key node count score size lot weight spans ids target repeats row block home start cells vector
    text_key training section fingerprint lang_pred kept component_id language of_source
""".split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a document DataFrame with IDs starting at 0 and extra columns with conflicting names."""
    return with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Coalesce to three partitions, checkpoint to keep plans small, and add conflicting columns."""
    return checkpoint_rows(df.coalesce(3)).withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_dataset_rows(table: str = "documents", scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{table}.parquet").to_pylist()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate text with roughly Zipfian word frequencies."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
