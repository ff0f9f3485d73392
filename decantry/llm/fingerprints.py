"""Lempel-Ziv phrase fingerprints, based on Raff and Nicholas (KDD 2017).

An LZ78 parse splits a text into the phrases that a dictionary compressor would learn from it. Texts
that compress well together share many phrases, so the Jaccard similarity of two phrase sets is a
proxy for compression distance. A fingerprint is a bottom-k MinHash sketch of the phrase set, used
to estimate that similarity.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.functions import ColumnOrName
from decantry.llm.arrays import (
    bytes_of,
    hash_spans,
    counts_to_offsets,
    offsets_to_parent_indices,
    run_starts,
)
from decantry.llm.batches import chunked_udf
from decantry.llm.workers import prepare_workers

SIGNATURE_SIZE = 128


def phrase_fingerprint(text: ColumnOrName, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest 32-bit phrase hashes of the full text, ascending, hex-encoded.

    If the text has fewer phrases, all are kept. Null or empty text gives an empty fingerprint.
    """

    def fingerprint(texts: pa.Array) -> pa.Array:
        data, offsets = bytes_of(texts)
        lengths_by_doc = [
            phrase_lengths(data[start:stop].tobytes())
            for start, stop in pairwise(offsets)
        ]
        lengths = np.concatenate(
            [np.array(doc_lengths, np.int64) for doc_lengths in lengths_by_doc]
        )
        phrase_offsets = counts_to_offsets([*map(len, lengths_by_doc)])
        byte_offsets = counts_to_offsets(lengths)
        doc_indices = offsets_to_parent_indices(phrase_offsets)
        starts = (
            byte_offsets[:-1] + (offsets - byte_offsets[phrase_offsets])[doc_indices]
        )
        packed_keys = np.sort(
            doc_indices << 32 | (hash_spans(data, starts, lengths) >> 32).view(np.int64)
        )
        packed_keys = packed_keys[run_starts(packed_keys)]
        doc_bounds = np.searchsorted(packed_keys, np.arange(len(offsets)) << 32)
        signatures = (
            packed_keys[start:stop][:size].astype(">u4")
            for start, stop in pairwise(doc_bounds)
        )
        return pa.array([hashes.tobytes().hex() for hashes in signatures], pa.string())

    return chunked_udf(fingerprint, "string")(text)


def fingerprint_documents(docs_df: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Add a deterministic ``fingerprint`` of the ``text`` column. Null text is treated as empty."""
    prepare_workers(docs_df.sparkSession)
    return docs_df.withColumn("fingerprint", phrase_fingerprint("text", size))


def fingerprint_similarity(
    left: ColumnOrName, right: ColumnOrName, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their fingerprints.

    The estimate is the fraction of the ``size`` smallest hashes in their union that appear in both.
    Two empty fingerprints have similarity 1, and null is treated as empty.
    """

    def compare(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        pairs = zip(left_values, right_values)
        return pa.array(
            [_estimate_similarity(a.as_py(), b.as_py(), size) for a, b in pairs],
            pa.float64(),
        )

    return F.arrow_udf(compare, "double")(left, right)


def phrase_lengths(data: bytes) -> list[int]:
    """Return LZ78 phrase lengths. Each phrase is the shortest unseen prefix of the remaining input.

    Any trailing bytes match an existing phrase and are ignored.
    """
    root = node = {}
    lengths, length = [], 1
    for byte in data:
        if byte in node:
            node = node[byte]
            length += 1
        else:
            node[byte] = {}
            lengths.append(length)
            node, length = root, 1
    return lengths


def _estimate_similarity(left: str | None, right: str | None, size: int) -> float:
    hashes = np.sort(np.frombuffer(bytes.fromhex((left or "") + (right or "")), ">u4"))
    hash_counts = np.diff(run_starts(hashes), append=len(hashes))[:size]
    return (
        np.count_nonzero(hash_counts > 1) / len(hash_counts)
        if len(hash_counts)
        else 1.0
    )
