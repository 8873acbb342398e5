"""PII recognizers: a regex pattern, a validator and context words for each entity type.

The patterns use possessive quantifiers and start only where a match can begin, so a run of a million digits or letters
neither overflows the regex engine's stack nor takes quadratic time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    split,
    substring,
    translate,
    when,
)

from clickweave.llm.arrays import let


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one type of PII."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    """Base confidence of a valid match, before context adjustments."""
    supporting_words: tuple[str, ...] = ()
    opposing_words: tuple[str, ...] = ()
    clue: str = "[0-9]"
    """A cheap prefilter pattern that every match contains. Texts without it are skipped."""
    is_fallback: bool = False
    """Whether to drop a span that is contained in another span."""


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum, in which every second digit from the right is doubled and its digits summed."""

    def add_digit(total: Column, position: Column) -> Column:
        digit = substring(digits, -position, 1)
        doubled = translate(digit, "0123456789", "0246813579")
        return total + when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    return aggregate(sequence(lit(1), length(digits)), lit(0), add_digit) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate the mod-97 checksum of an IBAN, mapping letters to the values 10 to 35."""

    def add_character(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = concat(substring(iban, 5, 30), substring(iban, 1, 4))
    return aggregate(split(rotated, ""), lit(0), add_character) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: when(length(digits).between(14, 19), passes_luhn(digits)),
    )


def _is_ipv4_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    compact = replace(match, lit(" "))
    return when(length(compact).between(15, 34), passes_mod_97(compact))


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "telephone",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_REFERENCE_WORDS = ("order", "invoice", "serial", "part", "isbn", "tracking")

MAIN_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        score=0.85,
        supporting_words=("email", "mail", "contact", "kontakt", "courriel", "correo"),
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
        score=0.75,
        supporting_words=("ip", "address", "host", "server", "client", "login"),
        opposing_words=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        0.8,
        _CARD_WORDS,
        _REFERENCE_WORDS,
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, 0.75, _PHONE_WORDS
    ),
)

ADDITIONAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        score=0.8,
        supporting_words=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_social_security_number,
        score=0.35,
        supporting_words=("ssn", "social security", "taxpayer"),
        opposing_words=_REFERENCE_WORDS,
    ),
    # Fallbacks for cards and phones that the main patterns merge with adjacent digits, and phones with no country code.
    Recognizer(
        "embedded_card",
        r"(?<![0-9A-Za-z])(?:[2-6][0-9]{13,18}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9A-Za-z])",
        _is_card_number,
        score=0.6,
        supporting_words=_CARD_WORDS,
        opposing_words=_REFERENCE_WORDS,
        is_fallback=True,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9-])(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9-])",
        _is_phone_number,
        score=0.55,
        supporting_words=_PHONE_WORDS,
        opposing_words=_REFERENCE_WORDS,
        is_fallback=True,
    ),
)

RECOGNIZERS = (*MAIN_RECOGNIZERS, *ADDITIONAL_RECOGNIZERS)
