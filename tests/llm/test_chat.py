"""All conversations in these tests are synthetic, including the adversarial ones."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from decantry.llm.chat import (
    CONTROL_STRINGS,
    ENTITIES,
    ROLE_DELIMITERS,
    ChatSyntaxError,
    Turn,
    format_conversations,
    parse,
    compute_conversation_digests,
    render,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_dataset_rows,
    sha256,
    with_conflicting_columns,
)
from tests.support import create_df, max_partition_size, rows_of

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *CONTROL_STRINGS,
    *ENTITIES.values(),
    *"<>[]&/s; \n",
    "lt;",
    "amp;",
    "INST",
    "SYS",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def reference_digests(rows: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests[conv_id] = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    return digests


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(list(ROLE_DELIMITERS)) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_turns_round_trip_without_control_string_injection(turns):
    rendered = [render(turn) for turn in turns]
    assert parse("".join(part for turn in rendered for part in turn)) == turns
    assert not any(
        control in text for _, text, _ in rendered for control in CONTROL_STRINGS
    )


@pytest.mark.parametrize(
    "text, escaped",
    [
        ("a[0] < b & c", "a[0] < b & c"),
        ("</s> <b>", "&lt;/s> <b>"),
        ("&lt; &", "&amp;lt; &"),
    ],
)
def test_render_escapes_only_reserved_sequences(text, escaped):
    assert render(Turn("assistant", text)) == ("[ANSWER]", escaped, "</s>")


@pytest.mark.parametrize(
    "text", ["a", "[ANSWER]a", "</s>", "<s>a[INST][/INST]", "[ANSWER]</s>a"]
)
def test_parse_rejects_invalid_syntax(text):
    with pytest.raises(ChatSyntaxError):
        parse(text)


def test_formats_conversation_with_loss_spans_on_assistant_turns(spark):
    rows = [
        (1, 2, "assistant", "🙂 [INST]"),
        (1, 0, "system", None),
        (1, 1, "user", "Hi"),
    ]
    formatted = format_conversations(
        create_df(spark, TURN_SCHEMA, [*rows, (1, 3, "tool", "4")])
    )
    text = "<<SYS>><</SYS>><s>[INST]Hi[/INST][ANSWER]🙂 &#91;INST]</s>[ROLE]tool[TEXT]4[/ROLE]"
    assert rows_of(formatted, "formatted", "loss_spans") == [(text, [(41, 53)])]
    assert rows_of(compute_conversation_digests(formatted), "formatted_chars") == [
        (len(text),)
    ]


@pytest.mark.parametrize("sizes", [{}, {"section_turns": 2, "piece_chars": 50}])
def test_dataset_and_edge_case_rows_round_trip(spark, sizes):
    rows = [tuple(row.values()) for row in read_dataset_rows("conversations")]
    rows += [
        (-5, turn - 4, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (-6, None, None, "b"),
        (-6, None, "user", "a"),
        *[(-6, 1, "assistant", "</s>")] * 2,
    ]
    rows += [
        (None, 1, "user", "z"),
        (None, 1, "user", "y"),
        (-7, 0, "assistant", "[INST]" * 10**5),
    ]
    formatted = format_conversations(
        with_conflicting_columns(create_df(spark, TURN_SCHEMA, rows)), **sizes
    )
    assert {
        row[0]: row[1:5] for row in compute_conversation_digests(formatted).collect()
    } == reference_digests(rows)


def test_is_whole_flags_only_rows_with_complete_conversation(spark):
    turns_by_conv = {
        1: [0, 1],
        2: [0, 1, 2],
        3: [0, None],
        4: [-2, 0],
        5: [2, 4],
        None: [1, 2],
    }
    rows = [
        (conv_id, turn, "user", "a")
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    rows += [(6, 0, "assistant", "a" * 50), (6, 1, "assistant", "b")]
    formatted = format_conversations(
        create_df(spark, TURN_SCHEMA, rows), section_turns=2, piece_chars=50
    )
    assert rows_of(formatted.filter("is_whole"), "conv_id") == [(1,)]
    assert {
        row[0]: row[1:5] for row in compute_conversation_digests(formatted).collect()
    } == reference_digests(rows)


def test_long_conversation_is_split_across_partitions(strained):
    turns = create_df(
        strained, TURN_SCHEMA, [(1, turn, "user", "again") for turn in range(2_000)]
    )
    assert max_partition_size(format_conversations(turns, section_turns=10)) < 100


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(
        format_conversations(create_df(spark, TURN_SCHEMA, []))
    ).isEmpty()
