"""Chat template formatting, validated by a render/parse round trip.

A formatted conversation is a sequence of turns with no separators::

    turn = "<<SYS>>" text "<</SYS>>"              a system turn
         | "<s>" "[INST]" text "[/INST]"          a user turn
         | "[ANSWER]" text "</s>"                 an assistant turn; its text is in the loss mask
         | "[ROLE]" text "[TEXT]" text "[/ROLE]"  any other role, with its name

``text`` cannot contain control strings, and uses ``&lt;``, ``&#91;`` and ``&amp;`` as escapes for
``<``, ``[`` and ``&``. Each turn is rendered with progressively stricter escaping until it parses
back to its input. This leaves safe text unchanged and prevents text from injecting a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from decantry.llm.batches import map_groups
from decantry.llm.words import text_or_empty
from decantry.llm.workers import prepare_workers

# Opening and closing control strings for each role.
ROLE_DELIMITERS = {
    "system": (("<<SYS>>",), "<</SYS>>"),
    "user": (("<s>", "[INST]"), "[/INST]"),
    "assistant": (("[ANSWER]",), "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_CLOSE = "[/ROLE]"
CONTROL_STRINGS = (
    *(
        control
        for opening, closing in ROLE_DELIMITERS.values()
        for control in (*opening, closing)
    ),
    *(ROLE_OPEN, ROLE_TEXT, ROLE_CLOSE),
)
ENTITIES = {"<": "&lt;", "[": "&#91;", "&": "&amp;"}

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_CONTROL_REGEX = re.compile(f"({_CONTROL_PATTERN})")
_ENTITY_REGEX = re.compile("|".join(ENTITIES.values()))
_ENTITY_TO_CHARACTER = {entity: character for character, entity in ENTITIES.items()}
_OPENING_TO_ROLE = {opening[0]: role for role, (opening, _) in ROLE_DELIMITERS.items()}
# Escaping levels, tried in order: none, the first character of control strings, then entities too.
_ESCAPE_REGEXES = (
    re.compile(r"\A(?!)"),
    re.compile(f"(?={_CONTROL_PATTERN})."),
    re.compile(f"(?={_CONTROL_PATTERN}|{_ENTITY_REGEX.pattern})."),
)
_LOSS_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_DIGEST_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_LAST_SECTION = (1 << 63) - 1


class Turn(NamedTuple):
    role: str
    text: str


class ChatSyntaxError(ValueError):
    """Raised when a string is not a valid sequence of turns."""


def format_conversations(
    turns_df: DataFrame, section_turns: int = 1_024, piece_chars: int = 1 << 22
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``section``, ``piece``, ``is_whole``, ``formatted`` and ``loss_spans`` (the
    code point ranges of assistant text in ``formatted``). Most conversations produce a single row
    with ``is_whole`` set. Long ones are split at turn boundaries into sections of ``section_turns``
    turn numbers, which are formatted in separate tasks, and then into chunks of about
    ``piece_chars`` characters. Concatenating by ``section`` and ``piece`` gives the full text.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role, then text. Duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    """
    prepare_workers(turns_df.sparkSession)
    sectioned_df = turns_df.select(
        "conv_id",
        F.coalesce(F.expr(f"turn div {section_turns:d}"), F.lit(_LAST_SECTION)).alias(
            "section"
        ),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    # A null-role marker row in section 0 indicates that the conversation has other sections.
    markers_df = (
        sectioned_df.where("section != 0")
        .select("conv_id", F.lit(0).alias("section"))
        .distinct()
    )
    sectioned_df = sectioned_df.unionByName(markers_df, allowMissingColumns=True)

    def format_section(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        is_only_section = (
            first_batch["section"][0].as_py() == 0 and first_batch["role"][0].is_valid
        )
        turns = chain.from_iterable(map(_iter_turns, chain([first_batch], batches)))
        for chunk_index, (formatted, loss_spans) in enumerate(
            _render_chunks(turns, piece_chars)
        ):
            yield pa.record_batch(
                {
                    "conv_id": first_batch["conv_id"].take([0]),
                    "section": first_batch["section"].take([0]),
                    "piece": [chunk_index],
                    "is_whole": [
                        is_only_section
                        and chunk_index == 0
                        and len(formatted) < piece_chars
                    ],
                    "formatted": [formatted],
                    "loss_spans": pa.array([loss_spans], _LOSS_SPANS_TYPE),
                }
            )

    output_schema = (
        f"conv_id {dict(sectioned_df.dtypes)['conv_id']}, section long, piece long, is_whole boolean, "
        "formatted string, loss_spans array<struct<start int, end int>>"
    )
    sort_columns = [F.isnotnull("role"), F.col("turn").asc_nulls_last(), "role", "text"]
    return map_groups(
        sectioned_df,
        ["conv_id", "section"],
        format_section,
        output_schema,
        sort_columns,
    )


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Return one row of counts and SHA-256 digests per formatted conversation.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline.
    ``loss_sha256`` hashes the unescaped text in the loss mask. Rows with ``is_whole`` set are hashed
    map-side, so their text is not shuffled. Hashing is order-dependent, so the chunks of any other
    conversation are streamed through a single task, one at a time.
    """
    prepare_workers(formatted_df.sparkSession)

    def digest_unsplit_rows(
        is_whole: pa.Array, texts: pa.Array, loss_spans: pa.Array
    ) -> pa.Array:
        rows = zip(is_whole.to_pylist(), _pieces(texts, loss_spans))
        return pa.array(
            [_digest([chunk]) if is_unsplit else None for is_unsplit, chunk in rows],
            _DIGEST_TYPE,
        )

    def digest_conversation(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        chunks = (
            _pieces(batch["text"], batch["spans"])
            for batch in chain([first_batch], batches)
        )
        digest = first_batch["digest"][0].as_py() or _digest(
            chain.from_iterable(chunks)
        )
        yield pa.record_batch(
            {
                "conv_id": first_batch["conv_id"].take([0]),
                "digest": pa.array([digest], _DIGEST_TYPE),
            }
        )

    digest_type = from_arrow_type(_DIGEST_TYPE)
    is_split = ~F.col("is_whole")
    chunks_df = formatted_df.select(
        "conv_id",
        "section",
        "piece",
        F.arrow_udf(digest_unsplit_rows, digest_type)(
            "is_whole", "formatted", "loss_spans"
        ).alias("digest"),
        F.when(is_split, F.col("formatted")).alias("text"),
        F.when(is_split, F.col("loss_spans")).alias("spans"),
    )
    output_schema = chunks_df.select("conv_id", "digest").schema.toDDL()
    digests_df = map_groups(
        chunks_df, ["conv_id"], digest_conversation, output_schema, ["section", "piece"]
    )
    return digests_df.select("conv_id", "digest.*")


def parse(formatted: str) -> list[Turn]:
    """Parse formatted text into turns, left to right with one control string of lookahead."""
    leading, *rest = _CONTROL_REGEX.split(formatted)
    tokens = zip(rest[::2], rest[1::2])

    def expect(control: str, preceding_text: str = "") -> str:
        actual, text = next(tokens, (None, ""))
        if actual != control or preceding_text:
            raise ChatSyntaxError(
                f"expected {control}, found {preceding_text[:40] or actual}"
            )
        return text

    turns, unexpected_text = [], leading
    while not unexpected_text and (token := next(tokens, None)):
        control, text = token
        if control == ROLE_OPEN:
            role, text, closing = unescape(text), expect(ROLE_TEXT), ROLE_CLOSE
        elif role := _OPENING_TO_ROLE.get(control):
            (_, *remaining_openers), closing = ROLE_DELIMITERS[role]
            for control in remaining_openers:
                text = expect(control, text)
        else:
            raise ChatSyntaxError(f"{control} opens no turn")
        unexpected_text = expect(closing)
        turns.append(Turn(role, unescape(text)))
    if unexpected_text:
        raise ChatSyntaxError(f"text outside a turn: {unexpected_text[:40]}")
    return turns


def unescape(text: str) -> str:
    return _ENTITY_REGEX.sub(lambda match: _ENTITY_TO_CHARACTER[match[0]], text)


def render(turn: Turn) -> tuple[str, str, str]:
    """Render a turn as ``(opening, text, closing)``, using the least escaping that round-trips."""
    for escape_regex in _ESCAPE_REGEXES:
        role, text = (
            escape_regex.sub(lambda match: ENTITIES[match[0]], field) for field in turn
        )
        opening, closing = ROLE_DELIMITERS.get(
            turn.role, ((ROLE_OPEN, role, ROLE_TEXT), ROLE_CLOSE)
        )
        rendered = "".join(opening), text, closing
        if _parses_as("".join(rendered), [turn]):
            return rendered
    raise ChatSyntaxError(
        f"a turn of role {turn.role!r} does not survive the round trip"
    )


def _parses_as(formatted: str, expected_turns: list[Turn]) -> bool:
    try:
        return parse(formatted) == expected_turns
    except ChatSyntaxError:
        return False


def _iter_turns(batch: pa.RecordBatch) -> Iterator[Turn]:
    turns = map(Turn, batch["role"].to_pylist(), batch["text"].to_pylist())
    return (turn for turn in turns if turn.role is not None)


def _pieces(texts: pa.Array, loss_spans: pa.Array) -> Iterator[tuple[str, list]]:
    return zip(texts.to_pylist(), loss_spans.to_pylist())


def _digest(chunks: Iterable[tuple[str, list]]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for text, spans in chunks:
        turns = parse(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in spans
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _render_chunks(
    turns: Iterable[Turn], piece_chars: int
) -> Iterator[tuple[str, list]]:
    parts, loss_spans, length = [], [], 0
    for turn in turns:
        opening, text, closing = render(turn)
        start = length + len(opening)
        if turn.role == "assistant":
            loss_spans.append((start, start + len(text)))
        parts += [opening, text, closing]
        length = start + len(text) + len(closing)
        if length >= piece_chars:
            yield "".join(parts), loss_spans
            parts, loss_spans, length = [], [], 0
    if parts:
        yield "".join(parts), loss_spans
