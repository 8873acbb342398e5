"""PII detection and redaction as column expressions that need no shuffle or Python worker.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums confirm them, and context
words raise or lower their confidence score.
"""

from __future__ import annotations

import codecs
import operator
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from clickweave.functions.columns import as_column
from clickweave.llm.arrays import let, prefix_scan
from clickweave.llm.recognizers import RECOGNIZERS, Recognizer

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_SUPPORT, _OPPOSITION = 0.3, 0.2
_UTF32_BOM = codecs.BOM_UTF32_BE


def detect_personal_data(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return the PII spans in a text, each with ``kind``, ``start``, ``end`` and ``score``.

    Offsets are zero-based code points, and ``end`` is exclusive. Each recognizer takes its leftmost non-overlapping
    matches, and a match that fails validation is not retried. Spans are sorted by start, then by recognizer order.
    At the default ``min_score``, context never drops a main recognizer's span. Null or empty text has no spans.
    """
    text = as_column(text)

    def find_prefiltered_spans(prefilter: str) -> Column:
        spans = (
            _find_recognizer_spans(text, r, rank)
            for rank, r in enumerate(recognizers)
            if r.clue == prefilter
        )
        return when(text.rlike(prefilter), concat(*spans)).otherwise(array())

    def drop_covered_fallbacks(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: ~span["is_fallback"] | (span["end"] > max_ends[i]),
            ),
        )

    candidates = concat(
        *map(
            find_prefiltered_spans,
            dict.fromkeys(recognizer.clue for recognizer in recognizers),
        )
    )
    confident_spans = sort_array(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    return transform(
        let(confident_spans, drop_covered_fallbacks),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end", "score"))
        ),
    )


def redact_spans(text: Column | str, spans: Column) -> Column:
    """Replace each span with a tag such as ``<EMAIL>``. Text without spans, including null, is returned unchanged.

    Overlapping spans are merged and take the tag of the first span.
    """
    text = as_column(text)

    def replace(spans: Column, utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prefix = _slice_utf32(utf32, max_ends[i], span["start"])
            tagged = concat(prefix, lit("<"), upper(span["kind"]), lit(">"))
            return when(span["start"] >= max_ends[i], tagged)

        suffix = _slice_utf32(utf32, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    def redact(spans: Column) -> Column:
        encoded = encode(text, "UTF-32")
        replaced = let(
            encoded,
            lambda utf32: let(
                _running_max_end(spans), lambda ends: replace(spans, utf32, ends)
            ),
        )
        return when(size(spans) > 0, replaced).otherwise(text)

    return let(spans, redact)


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    """Decode a slice of UTF-32 text. The fixed width of four bytes per code point avoids scanning from the start."""
    return decode(
        concat(lit(_UTF32_BOM), substring(utf32, 4 * start + 1, 4 * (end - start))),
        "UTF-32",
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return let(spans["end"], lambda ends: prefix_scan(ends, greatest))


def _find_recognizer_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a span per match, with a null score if invalid. Offsets are derived from the gaps between matches."""

    def build_spans(matches: Column, gaps: Column, utf32: Column) -> Column:
        def build_span(match: Column, end: Column) -> Column:
            start = end - length(match)
            left_context = _slice_utf32(
                utf32, greatest(start - _CONTEXT_BEFORE, lit(0)), start
            )
            context = concat_ws(
                " ", left_context, _slice_utf32(utf32, end, end + _CONTEXT_AFTER)
            )
            return struct(
                start.alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                when(recognizer.is_valid(match), _score(recognizer, context)).alias(
                    "score"
                ),
                lit(recognizer.is_fallback).alias("is_fallback"),
            )

        strides = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return let(
            let(strides, lambda strides: prefix_scan(strides, operator.add)),
            lambda ends: transform(
                matches, lambda match, i: build_span(match, ends[i + 1])
            ),
        )

    def locate_matches(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern),
            lambda gaps: let(
                encode(text, "UTF-32"), lambda utf32: build_spans(matches, gaps, utf32)
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches)


def _score(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        pattern = rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b"
        return context.rlike(pattern).cast("int") if words else lit(0)

    support = contains_any(recognizer.supporting_words)
    opposition = contains_any(recognizer.opposing_words)
    return F.round(
        least(
            recognizer.score + _SUPPORT * support - _OPPOSITION * opposition, lit(1.0)
        ),
        2,
    )
