"""Detect and redact personally identifiable information (PII) in text.

Regular expressions match fixed-format PII. A skip-chain conditional random field (CRF) tags names, street addresses
and account numbers. It links mentions of the same word, so a name introduced once is detected throughout the document.
"""

import re
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmill.llm import batches, columns, mentions, training
from filingmill.llm.skip_chain import Field

PATTERN_KINDS = ("email", "ip", "card", "phone")
TAGGED_KINDS = ("name", "address", "account")
KINDS = PATTERN_KINDS + TAGGED_KINDS
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

# The email and IP patterns skip non-matching runs in a single pass to avoid quadratic matching time.
EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[str, int, int]


def fit_tagger(
    annotated_df: DataFrame,
    max_training_rows: int = 2_000,
    max_example_bytes: int = 10_000,
) -> Field:
    """Fit the CRF on at most ``max_training_rows`` rows of ``text`` and ``spans`` in the ``detect_pii`` format.

    Skips texts that are null, empty or larger than ``max_example_bytes``, and spans whose kind is not in
    ``TAGGED_KINDS``. A CRF fitted on no examples predicts no spans.
    """
    examples = annotated_df.select(
        columns.sanitize_utf8("text").alias("text"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
    valid_examples = examples.filter(
        F.octet_length("text").between(1, max_example_bytes)
    )
    rows = training.bounded_sample(
        valid_examples, valid_examples.columns, max_training_rows
    ).collect()
    candidates = mentions.find_mentions(
        pa.array([row.text for row in rows], pa.string())
    )
    labels = np.zeros(len(candidates.start), np.int64)
    for row, (lo, hi) in zip(
        rows,
        pairwise(np.searchsorted(candidates.graph.document, np.arange(len(rows) + 1))),
    ):
        for span in (span for span in row.spans if span and span.kind in TAGGED_KINDS):
            start, end = (
                len(row.text[:char_offset].encode())
                for char_offset in (span.start, span.end)
            )
            overlaps_span = (candidates.start[lo:hi] < end) & (
                candidates.end[lo:hi] > start
            )
            labels[lo:hi][overlaps_span] = 1 + TAGGED_KINDS.index(span.kind)
    return Field.fit(
        candidates.graph,
        labels,
        1 + len(TAGGED_KINDS),
        mentions.N_FEATURES,
        mentions.N_EDGE_KINDS,
    )


def detect_pii(
    docs: DataFrame,
    tagger: Field,
    min_probability: float = 0.7,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add or overwrite a ``spans`` column with the PII detected in each full text, without a shuffle.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, measured in code points. Spans are sorted by start,
    then by ``KINDS`` order. Spans from different regexes may overlap. CRF spans never overlap another span, and all
    their tokens must reach ``min_probability``. Null or empty texts have no spans. The result depends only on the
    text, so duplicate rows get the same spans.
    """

    @F.arrow_udf(SPANS_SCHEMA)
    def find_spans(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        )
        for texts in batches.iter_text_blocks(arrays):
            yield pa.array(
                _detect_spans(texts, tagger, min_probability), pa.list_(span_type)
            )

    return columns.add_fields(
        docs, F.struct(find_spans(columns.sanitize_utf8(text_col)).alias("spans"))
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind, such as ``[NAME]``. Nulls are preserved."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return replace(F.make_valid_utf8(text), spans)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each regex that pass validation."""
    matches_by_kind = {
        "email": (
            match
            for match in EMAIL_PATTERN.finditer(text if "@" in text else "")
            if match[1]
        ),
        "ip": (
            match
            for match in IP_PATTERN.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in CARD_PATTERN.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in PHONE_PATTERN.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]


def _detect_spans(
    texts: pa.Array, tagger: Field, min_probability: float
) -> list[list[Span]]:
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        spans[row] = find_pattern_spans(texts[row].as_py())
    candidates = mentions.find_mentions(texts)
    probabilities = tagger.marginals(candidates.graph)
    labels = np.where(
        probabilities.max(axis=0) >= min_probability, probabilities.argmax(axis=0), 0
    )
    tagged_tokens = np.flatnonzero(labels)
    for start, end in pairwise(
        batches.run_offsets(candidates.graph.document[tagged_tokens])
    ):
        row = candidates.graph.document[tagged_tokens[start]]
        spans[row] += _merge_tagged_tokens(
            texts[row].as_py(), candidates, tagged_tokens[start:end], labels, spans[row]
        )
    return [
        sorted(row_spans, key=lambda span: (span[1], KINDS.index(span[0])))
        for row_spans in spans
    ]


def _merge_tagged_tokens(
    text: str,
    candidates: mentions.Mentions,
    tokens: np.ndarray,
    labels: np.ndarray,
    pattern_spans: list[Span],
) -> list[Span]:
    """Merge adjacent tokens with the same label into spans, skipping tokens that overlap a regex match."""
    data = text.encode()
    pattern_mask = np.zeros(len(text), bool)
    for _, start, end in pattern_spans:
        pattern_mask[start:end] = True
    byte_bounds = [
        0,
        *np.stack([candidates.start[tokens], candidates.end[tokens]], axis=1)
        .ravel()
        .tolist(),
    ]
    char_bounds = list(
        accumulate(
            len(data[start:end].decode()) for start, end in pairwise(byte_bounds)
        )
    )
    spans, prev_token = [], None
    for token, start, end in zip(tokens.tolist(), char_bounds[::2], char_bounds[1::2]):
        if pattern_mask[start:end].any():
            continue
        if (
            prev_token == token - 1
            and candidates.runs_on[token]
            and labels[prev_token] == labels[token]
        ):
            start = spans.pop()[1]
        spans.append((TAGGED_KINDS[labels[token] - 1], start, end))
        prev_token = token
    return spans


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_octet(digits: str) -> bool:
    return int(digits.lstrip("0")[:4] or 0) <= 255


def _is_card_number(digits: str) -> bool:
    """Return whether the number has 14 to 19 digits and a valid Luhn checksum."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )
