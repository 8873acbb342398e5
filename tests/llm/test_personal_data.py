"""Tests for PII detection and redaction, with reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from clickweave.llm import jobs
from clickweave.llm.personal_data import detect_personal_data, redact_spans
from tests.comparing import assert_rows_equal, executed_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    uses_python_workers,
    sample_rows,
    write_documents,
)

CARD_NUMBER = "4111111111111111"


def _is_card(match):
    digits = [int(digit) for digit in reversed(re.sub("[^0-9]", "", match))]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(re.sub("[^0-9]", "", match)) <= 15,
    ),
}


def _reference_pii_scan(text):
    spans = [
        (match.start(), rank, f"{pii_type}:{match.start()}:{match.end()}")
        for rank, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    serialized = ",".join(span for _, _, span in sorted(spans))
    return (
        *(serialized.count(f"{pii_type}:") for pii_type in REFERENCE_PATTERNS),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def _redact(spark, texts):
    redacted_df = documents(spark, enumerate(texts)).select(
        "doc_id", redact_spans("text", detect_personal_data("text"))
    )
    return [text for _, text in sorted(redacted_df.collect())]


def test_base_pii_types_match_reference_patterns(spark, tmp_path, medium_dir):
    rng = random.Random(1)
    fragments = [
        *"  ..--_+@a1(é\N{GRINNING FACE}",
        "a@b.c",
        "1.2.3.4",
        "0255",
        "256",
        "9" * 12,
        CARD_NUMBER,
        "+1 (555) 010-0199",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
    ]
    rows = [
        *sample_rows(medium_dir),
        *EDGE_CASE_ROWS,
        *enumerate(fuzz_texts),
        (0, "a@b.c_d@e.f"),
        (0, f"{CARD_NUMBER}@example.com"),
    ]
    spans_df = jobs.personal_data_spans(spark, write_documents(tmp_path, rows))
    assert_rows_equal(
        spans_df.drop("spans"),
        [(doc_id, *_reference_pii_scan(text)) for doc_id, text in rows],
    )
    for row in spans_df.collect():
        base_spans = ",".join(
            span
            for span in row.spans.split(",")
            if span.partition(":")[0] in REFERENCE_PATTERNS
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256
    plan = executed_plan(spans_df)
    assert "Exchange" not in plan and not uses_python_workers(plan)


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay <IBAN> now",
        "pay GB83 WEST 1234 5698 7654 32 now": None,
        "SSN: 078-05-1120": "SSN: <SSN>",
        "row 078-05-1120": None,
        "SSN: 000-05-1120": None,
        "on (555) 010-0199": "on <LOCAL_PHONE>",
        "invoice 555-010-0199": None,
        f"10.0.0.1 {CARD_NUMBER}": "<IP> <EMBEDDED_CARD>",
        f"{CARD_NUMBER[:-1]}2": None,
    }
    assert _redact(spark, cases) == [
        expected or text for text, expected in cases.items()
    ]


def test_context_window_extends_past_adjacent_matches(spark):
    # These SSNs are synthetic.
    first_ssn = "078-05-1120"
    second_ssn = "219-09-9999"
    emoji = "\N{GRINNING FACE}"
    cases = {
        f"SSN: {first_ssn}, {second_ssn}": "SSN: <SSN>, <SSN>",
        f"{first_ssn}, {second_ssn} (SSN)": "<SSN>, <SSN> (SSN)",
        "invoice 555-010-0198, 555-010-0199": None,
        # The context window is exactly 40 code points before a span and 20 after it.
        f"SSN {first_ssn}{emoji * 25}{second_ssn}": f"SSN <SSN>{emoji * 25}<SSN>",
        f"SSN {first_ssn}{emoji * 26}{second_ssn}": f"SSN <SSN>{emoji * 26}{second_ssn}",
        f"{first_ssn}{emoji * 5}{second_ssn} SSN": f"<SSN>{emoji * 5}<SSN> SSN",
        f"{first_ssn}{emoji * 6}{second_ssn} SSN": f"{first_ssn}{emoji * 6}<SSN> SSN",
    }
    assert _redact(spark, cases) == [
        expected or text for text, expected in cases.items()
    ]


def test_context_words_adjust_confidence_score(spark):
    texts = [
        "Server 10.0.0.1",
        "at 10.0.0.1",
        "version 10.0.0.1",
        "server" + " far" * 20 + " 10.0.0.1",
    ]
    scores_df = documents(spark, enumerate(texts)).select(
        "doc_id", detect_personal_data("text")["score"]
    )
    assert_rows_equal(scores_df, enumerate([[1.0], [0.75], [0.55], [0.75]]))


def test_redaction_preserves_surrounding_text_and_merges_overlapping_spans(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    emoji = "\N{GRINNING FACE}"
    texts = [
        None,
        "",
        "clean",
        f"{bom}{emoji} a@b.c{bom}é +1 (555) 010-0199",
        "x@10.0.0.1.example.com",
    ]
    assert _redact(spark, texts) == [
        None,
        "",
        "clean",
        f"{bom}{emoji} <EMAIL>{bom}é <PHONE>",
        "<EMAIL>",
    ]


def test_handles_long_runs_and_many_spans_without_truncation(spark):
    long_runs = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "+1" + " " * 300_000,
    ]
    texts = [*long_runs, "a@b" + ".c" * 150_000, "é a@b.c " * 20_000]
    assert _redact(spark, texts) == [*long_runs, "<EMAIL>", "é <EMAIL> " * 20_000]
