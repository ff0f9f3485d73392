from __future__ import annotations

import base64
import os
import random
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
import tiktoken

from decantry.llm.byte_bpe import DEFAULT_RANKS, ByteBPE
from decantry.llm.queries import round_trip_tokens
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read_dataset_rows,
    generate_text,
    sha256,
)
from tests.support import get_data_dir, create_df, rows_of

# GPT-2 pre-tokenization regex.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [*" \n\t\r\x0b\x0c\x1c\x85\xa0\u1680\u2003\u3000\u200b", "  ", " ", " "]
FRAGMENTS += [
    "the",
    "The",
    "42",
    "٣",
    "²",
    "é",
    "e\u0301",
    "ß",
    "漢字",
    "の",
    "🙂",
    "…",
    "!!",
    "\0",
]
FRAGMENTS += ["<|endoftext|>", "aaaa", "----", "'", "s", "'ll"]


def reference_encoding(name: str = DEFAULT_RANKS) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def build_corpus() -> list[str | None]:
    rng = random.Random(9)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(2_000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(rng, 100_000),
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def vocabulary(spark) -> ByteBPE:
    return ByteBPE(spark)


@pytest.mark.parametrize("name", [DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_ids_and_offsets_match_reference_and_round_trip(spark, name):
    tokenizer = ByteBPE(spark, f"{os.environ['TOKENIZER_DIR']}/{name}")
    reference, expected = reference_encoding(name), []
    for doc_id, text in enumerate(text or "" for text in build_corpus()):
        ids = reference.encode_ordinary(text)
        byte_to_char = [index for index, char in enumerate(text) for _ in char.encode()]
        byte_spans = list(
            pairwise(
                accumulate(map(len, reference.decode_tokens_bytes(ids)), initial=0)
            )
        )
        starts = [byte_to_char[start] for start, _ in byte_spans]
        expected.append(
            (
                doc_id,
                ids,
                starts,
                [byte_to_char[end - 1] + 1 for _, end in byte_spans],
                text,
            )
        )
    encoded = tokenizer.encode(documents(spark, build_corpus()).coalesce(2))
    assert (
        rows_of(encoded, "doc_id", "ids", "starts", "ends", tokenizer.decode("ids"))
        == expected
    )


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_characters(
    spark, vocabulary
):
    ids = reference_encoding().encode_ordinary("a漢")
    id_lists = [ids, ids[:-1], ids[2:3], [64, None, -1, 10**6], [], None]
    ids_df = create_df(spark, "n int, ids array<int>", enumerate(id_lists)).coalesce(1)
    texts = [text for _, text in rows_of(ids_df, "n", vocabulary.decode("ids"))]
    assert texts == ["a漢", "a\ufffd", "\ufffd", "a\ufffd\ufffd\ufffd", "", ""]


@pytest.mark.parametrize("rows", [[], [(None, None), (1, ""), (1, "")]])
def test_null_or_empty_text_encodes_to_no_tokens(spark, vocabulary, rows):
    encoded = vocabulary.encode(create_df(spark, DOCUMENT_SCHEMA, rows).coalesce(1))
    assert rows_of(encoded, "doc_id", "ids", "ends") == [
        (doc_id, [], []) for doc_id, _ in rows
    ]


def test_round_trip_report_hashes_ids_and_decoded_bytes(spark):
    reference, expected = reference_encoding(), []
    for row in read_dataset_rows():
        text = row["text"]
        ids = reference.encode_ordinary(row["text"])
        digests = sha256(" ".join(map(str, ids))), sha256(text)
        expected.append((row["doc_id"], len(ids), *digests, len(text)))
    assert rows_of(round_trip_tokens(spark, get_data_dir("sf0.001"))) == sorted(
        expected
    )
