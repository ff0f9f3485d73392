"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over each text finds at-signs, digits, URL schemes and keywords. The
parsers in ``pii_parsers`` run only around those anchors to find each span's bounds and validate it.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decantry.llm import pii_parsers as parsers
from decantry.llm.batches import chunked_udf
from decantry.llm.words import text_or_empty
from decantry.llm.workers import prepare_workers

# Maps each PII kind to its parser and lowercase anchors. Spans are reported in this order.
DETECTORS = {
    "email": (parsers.parse_email, ["@"]),
    "ip": (parsers.parse_ip, parsers.DIGITS),
    "card": (parsers.parse_card, parsers.DIGITS),
    "phone": (parsers.parse_phone, [f"+{digit}" for digit in parsers.DIGITS]),
    "access_key": (parsers.parse_access_key, ["akia"]),
    "account": (
        parsers.parse_identifier,
        ["account", "account no", "account number", "acct"],
    ),
    "address": (
        parsers.parse_street_address,
        ["street", "avenue", "road", "boulevard", "lane"],
    ),
    "iban": (parsers.parse_iban, ["iban"]),
    "ipv6": (parsers.parse_ipv6, [":"]),
    "login_url": (parsers.parse_login_url, ["://"]),
    "national_id": (
        parsers.parse_identifier,
        ["ssn", "social security number", "passport", "passport no", "passport number"],
    ),
    "secret": (
        parsers.parse_secret,
        ["password", "passwd", "secret", "token", "api_key", "apikey"],
    ),
}
PII_KINDS = tuple(DETECTORS)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end)`` in ``PII_KINDS`` order, then by start.

    Offsets are in code points and end-exclusive. Spans of the same kind never overlap, but spans of
    different kinds may. Null and empty texts have no spans.
    """
    prepare_workers(docs.sparkSession)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([scan(text) for text in texts.to_pylist()], _SPANS_TYPE)

    scan_udf = chunked_udf(scan_batch, "array<struct<kind string, start int, end int>>")
    return docs.withColumn("spans", scan_udf(text_or_empty("text")))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, preserving nulls.

    Overlapping spans are merged and use the placeholder of the span that starts first.
    """
    prepare_workers(docs.sparkSession)

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and redact(text) for text in texts.to_pylist()], pa.string()
        )

    return docs.withColumn(
        "text", chunked_udf(redact_batch, "string")(F.make_valid_utf8("text"))
    )


def scan(text: str) -> list[tuple[str, int, int]]:
    """Return the PII spans in ``text`` as ``(kind, start, end)`` tuples."""
    # Convert to ASCII first to preserve offsets, since ``str.lower`` can change the length.
    lowercased = text.encode("ascii", "replace").lower().decode()
    min_starts = defaultdict(int)
    spans_by_kind = defaultdict(list)
    for last_idx, (length, kinds) in _build_anchor_automaton().iter(lowercased):
        anchor_start = last_idx + 1 - length
        for kind in kinds:
            parse = DETECTORS[kind][0]
            min_start = min_starts[kind]
            if anchor_start >= min_start and (
                match := parse(text, anchor_start, last_idx + 1, min_start)
            ):
                min_starts[kind] = match.end
                if match.valid:
                    spans_by_kind[kind].append((kind, match.start, match.end))
    return [span for kind in PII_KINDS for span in spans_by_kind.get(kind, ())]


def redact(text: str) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(scan(text), key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    kinds_by_anchor = defaultdict(list)
    for kind, (_, anchors) in DETECTORS.items():
        for anchor in anchors:
            kinds_by_anchor[anchor].append(kind)
    automaton = ahocorasick.Automaton()
    for anchor, kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton
